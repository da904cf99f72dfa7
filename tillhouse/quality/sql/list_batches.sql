WITH files AS (
    SELECT DISTINCT file_path, split_part(file_path, '/', 1) AS feed,
           TRY_CAST(split_part(file_path, '/', 2) AS DATE) AS batch_date
    FROM source_lines
    WHERE regexp_full_match(file_path, '(users|promotions|transactions)/\d{4}-\d\d-\d\d/[^/]*\.csv')
)
SELECT feed, batch_date, row_number() OVER w AS batch_no, lead(batch_date) OVER w AS next_date,
       lead(batch_date) OVER w - batch_date - 1 AS gap_days, count(*) AS file_count
FROM files
WHERE year(batch_date) >= 1
GROUP BY feed, batch_date
WINDOW w AS (PARTITION BY feed ORDER BY batch_date)
