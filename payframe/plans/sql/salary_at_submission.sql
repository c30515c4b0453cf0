WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, emp_id, recorded_at,
         CASE WHEN isfinite(salary) THEN salary END AS salary
  FROM roster_entries
),
salaries AS (
  SELECT entry_id, recorded_at, -1 AS revision_id, salary FROM entries WHERE salary IS NOT NULL
  UNION ALL
  SELECT DISTINCT entry_id, recorded_at, revision_id, salary FROM salary_revisions WHERE isfinite(salary)
),
pay AS (WITH subs AS (
  SELECT DISTINCT ON (submission_id) * FROM pay_submissions
),
parsed AS (
  SELECT submission_id, emp_id,
         CASE WHEN regexp_full_match(annual_salary, '[+-]?[0-9]+') THEN TRY_CAST(annual_salary AS INTEGER) END AS annual_salary,
         CASE WHEN regexp_full_match(trim(bonus_pct, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(trim(bonus_pct, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE))
              THEN TRY_CAST(trim(bonus_pct, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS bonus_pct,
         CASE WHEN regexp_full_match(meal_allowance, '[+-]?[0-9]+') THEN TRY_CAST(meal_allowance AS INTEGER) END AS meal_allowance,
         submitted_at, received_at, channel,
         annual_salary AS raw_annual_salary, bonus_pct AS raw_bonus_pct, meal_allowance AS raw_meal_allowance
  FROM subs
),
checked AS (
  SELECT *, (emp_id IS NOT NULL AND annual_salary IS NOT NULL AND bonus_pct IS NOT NULL
             AND meal_allowance IS NOT NULL) AS is_valid
  FROM parsed
)
SELECT submission_id, emp_id, annual_salary, bonus_pct, meal_allowance, ((annual_salary * (1 + bonus_pct / 100) + meal_allowance) / 12) * CAST(0.87 AS DOUBLE) AS net_monthly_pay FROM checked WHERE is_valid),
asked AS (SELECT DISTINCT submission_id, emp_id, submitted_at FROM pay_submissions),
held AS (
  SELECT a.submission_id, e.entry_id, arg_max(s.salary, (s.recorded_at, s.revision_id)) AS salary
  FROM asked a
  JOIN entries e ON e.emp_id = a.emp_id AND e.recorded_at <= a.submitted_at
  LEFT JOIN salaries s ON s.entry_id = e.entry_id AND s.recorded_at <= a.submitted_at
  GROUP BY ALL
),
sums AS (
  SELECT submission_id, count(*) AS n_positions, sum(salary::DECIMAL(38, 6))::DOUBLE AS roster_salary
  FROM held GROUP BY submission_id
)
SELECT a.submission_id, a.emp_id, a.submitted_at, p.net_monthly_pay,
       coalesce(s.n_positions, 0) AS n_positions, s.roster_salary,
       p.net_monthly_pay / 1000 - s.roster_salary AS difference
FROM asked a LEFT JOIN pay p USING (submission_id) LEFT JOIN sums s USING (submission_id)
