WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
),
ext AS (SELECT roster_id, max(salary) AS max_salary, min(salary) AS min_salary FROM entries GROUP BY roster_id)
SELECT roster_id, max_salary, min_salary,
       CASE WHEN CASE WHEN max_salary > -2147483649 AND max_salary < 2147483648 THEN CAST(trunc(max_salary) AS INTEGER) END IS NOT NULL THEN printf((SELECT template FROM message_templates WHERE active AND lang = 'ru' AND kind = 'highest'), CASE WHEN max_salary > -2147483649 AND max_salary < 2147483648 THEN CAST(trunc(max_salary) AS INTEGER) END) END AS highest_line,
       CASE WHEN CASE WHEN min_salary > -2147483649 AND min_salary < 2147483648 THEN CAST(trunc(min_salary) AS INTEGER) END IS NOT NULL THEN printf((SELECT template FROM message_templates WHERE active AND lang = 'ru' AND kind = 'lowest'), CASE WHEN min_salary > -2147483649 AND min_salary < 2147483648 THEN CAST(trunc(min_salary) AS INTEGER) END) END AS lowest_line
FROM ext
