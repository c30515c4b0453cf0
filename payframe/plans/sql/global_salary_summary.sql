WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
)
SELECT count(*) AS n_entries,
         count(salary) AS n_salaries,
         coalesce(CAST(sum(CAST(salary AS DECIMAL(38,10))) AS DOUBLE), 0.0) AS total,
         CAST(CAST(CAST(replace(CAST(sum(CAST(salary AS DECIMAL(38,10))) AS VARCHAR), '.', '') AS HUGEINT) * 10000000000 // nullif(count(salary), 0) AS VARCHAR) || 'e-20' AS DOUBLE) AS mean,
         min(salary) AS min_salary,
         max(salary) AS max_salary
FROM entries
