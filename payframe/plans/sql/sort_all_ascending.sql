WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
)
SELECT row_number() OVER (ORDER BY salary ASC NULLS LAST, roster_id, seq) AS rank, entry_id, roster_id, seq, salary
FROM entries
