WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, emp_id, salary FROM roster_entries
),
recorded AS (
  SELECT 'entry' AS source, entry_id AS item_id, roster_id, emp_id, salary FROM entries WHERE isfinite(salary)
  UNION ALL
  SELECT 'revision', r.revision_id, e.roster_id, e.emp_id, r.salary
  FROM (SELECT DISTINCT ON (revision_id) * FROM salary_revisions) r JOIN entries e USING (entry_id)
  WHERE isfinite(r.salary)
),
medians AS (
  SELECT roster_id, quantile_disc(salary, 0.5) AS median_salary FROM recorded GROUP BY roster_id
)
SELECT source, item_id, roster_id, emp_id, salary, median_salary
FROM recorded JOIN medians USING (roster_id)
WHERE salary >= 10 * median_salary OR 10 * salary <= median_salary
