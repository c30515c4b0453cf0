WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY roster_id ORDER BY salary, seq) AS rank
  FROM entries WHERE salary IS NOT NULL
)
SELECT roster_id, rank,
       CASE WHEN CASE WHEN salary > -2147483649 AND salary < 2147483648 THEN CAST(trunc(salary) AS INTEGER) END IS NOT NULL AND (CASE WHEN (salary * CAST(1.07 AS DOUBLE)) >= -9.223372036854775808e18 AND (salary * CAST(1.07 AS DOUBLE)) < 9.223372036854775808e18 THEN CAST(floor(salary * CAST(1.07 AS DOUBLE)) AS BIGINT) + CASE WHEN (salary * CAST(1.07 AS DOUBLE)) - floor(salary * CAST(1.07 AS DOUBLE)) >= 0.5 THEN 1 ELSE 0 END END) IS NOT NULL
            THEN printf((SELECT template FROM message_templates WHERE active AND lang = 'ru' AND kind = 'indexed'), CASE WHEN salary > -2147483649 AND salary < 2147483648 THEN CAST(trunc(salary) AS INTEGER) END, CASE WHEN (salary * CAST(1.07 AS DOUBLE)) >= -9.223372036854775808e18 AND (salary * CAST(1.07 AS DOUBLE)) < 9.223372036854775808e18 THEN CAST(floor(salary * CAST(1.07 AS DOUBLE)) AS BIGINT) + CASE WHEN (salary * CAST(1.07 AS DOUBLE)) - floor(salary * CAST(1.07 AS DOUBLE)) >= 0.5 THEN 1 ELSE 0 END END) END AS line
FROM ranked
