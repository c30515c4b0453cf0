WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
),
y1 AS (SELECT entry_id, roster_id, CASE WHEN (salary * CAST(1.07 AS DOUBLE)) >= -9.223372036854775808e18 AND (salary * CAST(1.07 AS DOUBLE)) < 9.223372036854775808e18 THEN CAST(floor(salary * CAST(1.07 AS DOUBLE)) AS BIGINT) + CASE WHEN (salary * CAST(1.07 AS DOUBLE)) - floor(salary * CAST(1.07 AS DOUBLE)) >= 0.5 THEN 1 ELSE 0 END END AS a1 FROM entries WHERE salary IS NOT NULL),
y2 AS (SELECT *, CASE WHEN (CAST(a1 AS DOUBLE) * CAST(1.07 AS DOUBLE)) >= -9.223372036854775808e18 AND (CAST(a1 AS DOUBLE) * CAST(1.07 AS DOUBLE)) < 9.223372036854775808e18 THEN CAST(floor(CAST(a1 AS DOUBLE) * CAST(1.07 AS DOUBLE)) AS BIGINT) + CASE WHEN (CAST(a1 AS DOUBLE) * CAST(1.07 AS DOUBLE)) - floor(CAST(a1 AS DOUBLE) * CAST(1.07 AS DOUBLE)) >= 0.5 THEN 1 ELSE 0 END END AS a2 FROM y1),
y3 AS (SELECT *, CASE WHEN (CAST(a2 AS DOUBLE) * CAST(1.07 AS DOUBLE)) >= -9.223372036854775808e18 AND (CAST(a2 AS DOUBLE) * CAST(1.07 AS DOUBLE)) < 9.223372036854775808e18 THEN CAST(floor(CAST(a2 AS DOUBLE) * CAST(1.07 AS DOUBLE)) AS BIGINT) + CASE WHEN (CAST(a2 AS DOUBLE) * CAST(1.07 AS DOUBLE)) - floor(CAST(a2 AS DOUBLE) * CAST(1.07 AS DOUBLE)) >= 0.5 THEN 1 ELSE 0 END END AS a3 FROM y2),
y4 AS (SELECT *, CASE WHEN (CAST(a3 AS DOUBLE) * CAST(1.07 AS DOUBLE)) >= -9.223372036854775808e18 AND (CAST(a3 AS DOUBLE) * CAST(1.07 AS DOUBLE)) < 9.223372036854775808e18 THEN CAST(floor(CAST(a3 AS DOUBLE) * CAST(1.07 AS DOUBLE)) AS BIGINT) + CASE WHEN (CAST(a3 AS DOUBLE) * CAST(1.07 AS DOUBLE)) - floor(CAST(a3 AS DOUBLE) * CAST(1.07 AS DOUBLE)) >= 0.5 THEN 1 ELSE 0 END END AS a4 FROM y3),
y5 AS (SELECT *, CASE WHEN (CAST(a4 AS DOUBLE) * CAST(1.07 AS DOUBLE)) >= -9.223372036854775808e18 AND (CAST(a4 AS DOUBLE) * CAST(1.07 AS DOUBLE)) < 9.223372036854775808e18 THEN CAST(floor(CAST(a4 AS DOUBLE) * CAST(1.07 AS DOUBLE)) AS BIGINT) + CASE WHEN (CAST(a4 AS DOUBLE) * CAST(1.07 AS DOUBLE)) - floor(CAST(a4 AS DOUBLE) * CAST(1.07 AS DOUBLE)) >= 0.5 THEN 1 ELSE 0 END END AS a5 FROM y4)
SELECT entry_id, roster_id, 1 AS year, a1 AS amount FROM y5
UNION ALL SELECT entry_id, roster_id, 2, a2 FROM y5
UNION ALL SELECT entry_id, roster_id, 3, a3 FROM y5
UNION ALL SELECT entry_id, roster_id, 4, a4 FROM y5
UNION ALL SELECT entry_id, roster_id, 5, a5 FROM y5
