WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
)
SELECT roster_id, CAST(count(*) FILTER (WHERE salary <= 130) AS BIGINT) AS n_at_most FROM entries GROUP BY roster_id
