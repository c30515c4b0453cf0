WITH subs AS (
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
priced AS (
  SELECT *, (annual_salary * (1 + bonus_pct / 100) + meal_allowance) / 12 AS gross
  FROM checked WHERE is_valid
),
months AS (
  SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS TIMESTAMPTZ) AS after
  FROM range(TIMESTAMP '2026-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)
),
due AS (
  SELECT emp_id, month, gross, row_number() OVER (PARTITION BY emp_id, month ORDER BY submitted_at DESC, submission_id DESC) AS rn
  FROM priced JOIN months ON submitted_at < after
)
SELECT emp_id, count(*) AS n_months, sum(gross) AS gross_income, sum(gross) * 0.13::DOUBLE AS tax,
       sum(gross * 0.87::DOUBLE) AS net_pay
FROM due WHERE rn = 1 GROUP BY emp_id
