WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY roster_id, seq) AS position FROM entries
)
SELECT position, entry_id, roster_id, seq, salary FROM numbered
