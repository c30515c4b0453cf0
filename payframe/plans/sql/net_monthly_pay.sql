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
)
SELECT submission_id, emp_id, annual_salary, bonus_pct, meal_allowance, ((annual_salary * (1 + bonus_pct / 100) + meal_allowance) / 12) * CAST(0.87 AS DOUBLE) AS net_monthly_pay FROM checked WHERE is_valid
