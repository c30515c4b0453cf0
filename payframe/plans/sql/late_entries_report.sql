WITH entries AS (
  SELECT DISTINCT ON (entry_id) * FROM roster_entries
)
SELECT roster_id, CAST(date_trunc('week', loaded_at) AS DATE) AS week_start,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(recorded_at) >= 14 * 86400 * 1000000::BIGINT) AS n_late,
       count(*) AS n_entries
FROM entries GROUP BY ALL HAVING n_late > 0
