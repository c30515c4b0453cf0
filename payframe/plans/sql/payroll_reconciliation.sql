WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
),
salaries AS (
  SELECT entry_id, recorded_at, -1 AS revision_id, salary FROM entries
  UNION ALL
  SELECT DISTINCT entry_id, recorded_at, revision_id, CASE WHEN isfinite(salary) THEN salary END
  FROM salary_revisions
),
subs AS (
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
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY submitted_at DESC, submission_id DESC) AS rn
  FROM checked WHERE is_valid
),
payroll AS (
  SELECT emp_id, ((annual_salary * (1 + bonus_pct / 100) + meal_allowance) / 12) * CAST(0.87 AS DOUBLE) AS net_monthly_pay
  FROM latest WHERE rn = 1
),
in_force AS (
  SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC, revision_id DESC) AS rn
  FROM salaries WHERE salary IS NOT NULL
),
rosters AS (
  SELECT e.emp_id, count(*) AS n_positions,
         CAST(sum(CAST(s.salary AS DECIMAL(38,10))) AS DOUBLE) AS roster_salary
  FROM entries e LEFT JOIN in_force s ON s.entry_id = e.entry_id AND s.rn = 1
  WHERE e.emp_id IS NOT NULL GROUP BY e.emp_id
)
SELECT coalesce(r.emp_id, p.emp_id) AS emp_id, coalesce(r.n_positions, 0) AS n_positions, r.roster_salary,
       p.net_monthly_pay, p.net_monthly_pay / 1000 - r.roster_salary AS difference
FROM rosters r FULL JOIN payroll p ON r.emp_id = p.emp_id
