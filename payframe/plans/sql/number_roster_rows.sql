WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY roster_id ORDER BY seq) AS position FROM entries
)
SELECT roster_id, position, entry_id, seq, salary FROM numbered
