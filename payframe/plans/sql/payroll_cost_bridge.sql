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
months AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH)) AS month
),
held AS (
  SELECT e.roster_id, m.month::DATE AS month,
         arg_max(s.salary, (s.recorded_at, s.revision_id))
           FILTER (s.recorded_at < m.month::TIMESTAMPTZ AND e.recorded_at < m.month::TIMESTAMPTZ) AS opening,
         arg_max(s.salary, (s.recorded_at, s.revision_id)) AS closing
  FROM entries e CROSS JOIN months m
  LEFT JOIN salaries s ON s.entry_id = e.entry_id AND s.recorded_at < (m.month + INTERVAL 1 MONTH)::TIMESTAMPTZ
  WHERE e.recorded_at < (m.month + INTERVAL 1 MONTH)::TIMESTAMPTZ
  GROUP BY e.entry_id, e.roster_id, m.month
),
exact AS (
  SELECT roster_id, month, opening::DECIMAL(38, 6) AS opening, closing::DECIMAL(38, 6) AS closing FROM held
)
SELECT roster_id, month,
       coalesce(sum(opening), 0)::DOUBLE AS opening_total,
       coalesce(sum(closing) FILTER (opening IS NULL), 0)::DOUBLE AS new_positions,
       coalesce(sum(closing - opening) FILTER (closing > opening), 0)::DOUBLE AS raises,
       coalesce(sum(closing - opening) FILTER (closing < opening), 0)::DOUBLE AS cuts,
       coalesce(sum(closing), 0)::DOUBLE AS closing_total
FROM exact GROUP BY GROUPING SETS ((roster_id, month), (month))
