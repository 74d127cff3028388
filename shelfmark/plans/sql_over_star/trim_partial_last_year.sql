-- Journals whose last yearly row looks incompletely collected (threshold 0.5).
SELECT journal_id, year AS dropped_year, n AS last_count, prev AS previous_count
FROM (
    SELECT journal_id, year, n,
           lead(n) OVER (PARTITION BY journal_id ORDER BY year DESC) AS prev,
           row_number() OVER (PARTITION BY journal_id ORDER BY year DESC) AS rn
    FROM (SELECT journal_id, year, count(*) AS n FROM j_facts WHERE year IS NOT NULL GROUP BY ALL)
)
WHERE rn = 1 AND prev > 0 AND n < prev * 0.5
