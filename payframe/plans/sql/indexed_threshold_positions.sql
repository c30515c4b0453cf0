WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY roster_id ORDER BY seq) AS position FROM entries
)
SELECT * FROM (SELECT roster_id, position, entry_id, salary, CASE WHEN (salary * CAST(1.07 AS DOUBLE)) >= -9.223372036854775808e18 AND (salary * CAST(1.07 AS DOUBLE)) < 9.223372036854775808e18 THEN CAST(floor(salary * CAST(1.07 AS DOUBLE)) AS BIGINT) + CASE WHEN (salary * CAST(1.07 AS DOUBLE)) - floor(salary * CAST(1.07 AS DOUBLE)) >= 0.5 THEN 1 ELSE 0 END END AS raised FROM numbered) WHERE raised >= 120
