WITH entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, roster_id, seq, emp_id,
         CASE WHEN isfinite(salary) THEN salary END AS salary, recorded_at, loaded_at
  FROM roster_entries
),
items AS (
  SELECT roster_id, 'entry' AS source, entry_id AS item_id, salary, NULL::VARCHAR AS placement,
         NULL::BIGINT AS t, NULL::BIGINT AS batch_id, seq AS within
  FROM entries
  UNION ALL
  SELECT roster_id, 'hire', hire_id, CASE WHEN isfinite(salary) THEN salary END, placement,
         epoch_us(requested_at), batch_id, batch_pos
  FROM hire_batches WHERE placement = 'back'
)
SELECT roster_id,
       row_number() OVER (PARTITION BY roster_id ORDER BY (source = 'hire'), t, batch_id, within) AS pos,
       source, item_id, salary
FROM items
