WITH notes AS (
  SELECT note_id, emp_id, written_at, regexp_extract_all(lower(body), '[\p{L}\p{M}\p{N}]+') AS words
  FROM staff_notes
),
indexed AS (
  SELECT *, len(words) AS n_words, count(*) OVER () AS n_notes, avg(len(words)) OVER () AS mean_words
  FROM notes WHERE len(words) > 0
),
hits AS (
  SELECT note_id, emp_id, written_at, n_words, n_notes, mean_words, word,
         len(list_filter(words, lambda w: w = word)) AS n_times, count(*) OVER (PARTITION BY word) AS n_holding
  FROM indexed, (VALUES ('bonus'), ('премия')) searched(word)
  WHERE list_contains(words, word)
)
SELECT note_id, emp_id, written_at,
       sum(ln(1 + (n_notes - n_holding + 0.5::DOUBLE) / (n_holding + 0.5::DOUBLE)) * n_times * 2.2::DOUBLE
           / (n_times + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * n_words / mean_words))) AS score
FROM hits GROUP BY ALL
