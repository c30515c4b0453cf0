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
counted AS (
  SELECT *, row_number() OVER (PARTITION BY entry_id, recorded_at ORDER BY revision_id DESC) AS rn
  FROM salaries WHERE salary IS NOT NULL
),
steps AS (
  SELECT *, lag(salary) OVER (PARTITION BY entry_id ORDER BY recorded_at) AS previous_salary
  FROM counted WHERE rn = 1
)
SELECT e.emp_id, e.roster_id, e.entry_id, s.recorded_at, s.previous_salary, s.salary,
       s.salary - s.previous_salary AS change
FROM steps s JOIN entries e ON e.entry_id = s.entry_id
WHERE s.previous_salary IS NOT NULL AND e.emp_id IS NOT NULL
