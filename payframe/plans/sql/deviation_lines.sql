WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
),
means AS (
  SELECT roster_id, CAST(CAST(CAST(replace(CAST(sum(CAST(salary AS DECIMAL(38,10))) AS VARCHAR), '.', '') AS HUGEINT) * 10000000000 // nullif(count(salary), 0) AS VARCHAR) || 'e-20' AS DOUBLE) AS roster_mean
  FROM entries GROUP BY roster_id
),
report AS (
SELECT e.entry_id, e.roster_id, e.seq, e.salary, CASE WHEN e.salary > -2147483649 AND e.salary < 2147483648 THEN CAST(trunc(e.salary) AS INTEGER) END AS salary_int, m.roster_mean,
       CASE WHEN salary >= m.roster_mean THEN 'above' WHEN salary < m.roster_mean THEN 'below' END AS direction,
       CASE WHEN salary >= m.roster_mean THEN CASE WHEN ((salary / nullif(m.roster_mean, 0) - 1) * 100) >= -9.223372036854775808e18 AND ((salary / nullif(m.roster_mean, 0) - 1) * 100) < 9.223372036854775808e18 THEN CAST(floor((salary / nullif(m.roster_mean, 0) - 1) * 100) AS BIGINT) + CASE WHEN ((salary / nullif(m.roster_mean, 0) - 1) * 100) - floor((salary / nullif(m.roster_mean, 0) - 1) * 100) >= 0.5 THEN 1 ELSE 0 END END WHEN salary < m.roster_mean THEN CASE WHEN ((m.roster_mean / nullif(salary, 0) - 1) * 100) >= -9.223372036854775808e18 AND ((m.roster_mean / nullif(salary, 0) - 1) * 100) < 9.223372036854775808e18 THEN CAST(floor((m.roster_mean / nullif(salary, 0) - 1) * 100) AS BIGINT) + CASE WHEN ((m.roster_mean / nullif(salary, 0) - 1) * 100) - floor((m.roster_mean / nullif(salary, 0) - 1) * 100) >= 0.5 THEN 1 ELSE 0 END END END AS deviation_pct
FROM entries e JOIN means m USING (roster_id)
)
SELECT entry_id, roster_id,
       CASE WHEN salary_int IS NULL OR deviation_pct IS NULL THEN NULL
            WHEN direction = 'above' THEN printf((SELECT template FROM message_templates WHERE active AND lang = 'ru' AND kind = 'deviation_above'), salary_int, deviation_pct)
            WHEN direction = 'below' THEN printf((SELECT template FROM message_templates WHERE active AND lang = 'ru' AND kind = 'deviation_below'), salary_int, deviation_pct) END AS line
FROM report
