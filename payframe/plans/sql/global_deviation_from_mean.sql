WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
),
m AS (SELECT CAST(CAST(CAST(replace(CAST(sum(CAST(salary AS DECIMAL(38,10))) AS VARCHAR), '.', '') AS HUGEINT) * 10000000000 // nullif(count(salary), 0) AS VARCHAR) || 'e-20' AS DOUBLE) AS mean FROM entries)
SELECT entry_id, salary, CASE WHEN salary > -2147483649 AND salary < 2147483648 THEN CAST(trunc(salary) AS INTEGER) END AS salary_int, mean,
       CASE WHEN salary >= mean THEN 'above' WHEN salary < mean THEN 'below' END AS direction,
       CASE WHEN salary >= mean THEN CASE WHEN ((salary / nullif(mean, 0) - 1) * 100) >= -9.223372036854775808e18 AND ((salary / nullif(mean, 0) - 1) * 100) < 9.223372036854775808e18 THEN CAST(floor((salary / nullif(mean, 0) - 1) * 100) AS BIGINT) + CASE WHEN ((salary / nullif(mean, 0) - 1) * 100) - floor((salary / nullif(mean, 0) - 1) * 100) >= 0.5 THEN 1 ELSE 0 END END WHEN salary < mean THEN CASE WHEN ((mean / nullif(salary, 0) - 1) * 100) >= -9.223372036854775808e18 AND ((mean / nullif(salary, 0) - 1) * 100) < 9.223372036854775808e18 THEN CAST(floor((mean / nullif(salary, 0) - 1) * 100) AS BIGINT) + CASE WHEN ((mean / nullif(salary, 0) - 1) * 100) - floor((mean / nullif(salary, 0) - 1) * 100) >= 0.5 THEN 1 ELSE 0 END END END AS deviation_pct
FROM entries CROSS JOIN m
