WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY roster_id ORDER BY salary ASC NULLS LAST, seq) AS rank
  FROM entries
)
SELECT roster_id, rank, entry_id, salary FROM ranked WHERE rank > 0 AND rank <= 5
