WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
),
items AS (
  SELECT roster_id, entry_id, salary, false AS is_new, seq FROM entries
  UNION ALL
  SELECT DISTINCT roster_id, NULL::BIGINT, CAST(130 AS DOUBLE), true, NULL::BIGINT FROM entries
)
SELECT roster_id, row_number() OVER (PARTITION BY roster_id ORDER BY salary ASC NULLS LAST, is_new, seq) AS pos,
       entry_id, salary, is_new
FROM items
