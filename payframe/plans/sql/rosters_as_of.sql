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
in_force AS (
  SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY recorded_at DESC, revision_id DESC) AS rn
  FROM salaries WHERE salary IS NOT NULL AND recorded_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
)
SELECT e.entry_id, e.roster_id, e.seq, e.emp_id, s.salary, s.recorded_at AS salary_since
FROM entries e LEFT JOIN in_force s ON s.entry_id = e.entry_id AND s.rn = 1
WHERE e.recorded_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
