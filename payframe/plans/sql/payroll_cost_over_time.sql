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
-- Every moment at which a position may have another salary, with the one in force then.
moments AS (
  SELECT DISTINCT e.entry_id, e.roster_id, greatest(s.recorded_at, e.recorded_at) AS moment
  FROM entries e JOIN salaries s USING (entry_id)
),
in_force AS (
  SELECT m.entry_id, m.roster_id, m.moment, arg_max(s.salary, (s.recorded_at, s.revision_id)) AS salary
  FROM moments m JOIN salaries s ON s.entry_id = m.entry_id AND s.recorded_at <= m.moment
  GROUP BY ALL
),
steps AS (
  SELECT *, lag(salary) OVER (PARTITION BY entry_id ORDER BY moment) AS before FROM in_force
),
changes AS (
  SELECT roster_id, moment, count(*) AS n_changed, sum((before IS NULL)::BIGINT) AS gained,
         sum(salary::DECIMAL(38, 6)) - sum(coalesce(before, 0)::DECIMAL(38, 6)) AS change
  FROM steps WHERE salary IS DISTINCT FROM before GROUP BY ALL
)
SELECT roster_id, moment AS changed_at, n_changed,
       sum(gained) OVER so_far::BIGINT AS n_salaries, (sum(change) OVER so_far)::DOUBLE AS total_salary
FROM changes WINDOW so_far AS (PARTITION BY roster_id ORDER BY moment)
