WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY roster_id ORDER BY seq) AS position FROM entries
)
SELECT roster_id, position,
       CASE WHEN CASE WHEN salary > -2147483649 AND salary < 2147483648 THEN CAST(trunc(salary) AS INTEGER) END IS NOT NULL THEN printf((SELECT template FROM message_templates WHERE active AND lang = 'ru' AND kind = 'at_threshold'), CASE WHEN salary > -2147483649 AND salary < 2147483648 THEN CAST(trunc(salary) AS INTEGER) END, position) END AS line
FROM numbered WHERE salary >= 120
