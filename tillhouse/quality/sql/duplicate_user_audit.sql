WITH marked AS (
    SELECT *, max(updatedtime) OVER (PARTITION BY batch_date, userid) AS newest,
           count(*) OVER (PARTITION BY batch_date) AS batch_rows
    FROM user_feed
)
SELECT batch_date, userid, count(*) AS rows_before,
       greatest(1, count(*) FILTER (updatedtime = newest AND userid IS NOT NULL)) AS rows_after,
       rows_after > 1 AS still_repeated, batch_rows
FROM marked
GROUP BY batch_date, userid, batch_rows
HAVING count(*) > 1
