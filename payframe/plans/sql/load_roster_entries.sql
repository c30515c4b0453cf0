WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
)
SELECT entry_id, roster_id, seq, emp_id, salary, recorded_at, loaded_at FROM entries
