WITH apps AS (
    SELECT appid, count(*) AS row_count, count(DISTINCT userid) AS user_count,
           min(batch_date) AS first_batch, max(batch_date) AS last_batch
    FROM trans_feed ANTI JOIN merchants USING (appid)
    WHERE appid IS NOT NULL
    GROUP BY appid
)
SELECT *, row_number() OVER w AS place,
       (sum(row_count) OVER w + (SELECT count(*) FROM trans_feed JOIN merchants USING (appid)))::DOUBLE
           / (SELECT count(appid) FROM trans_feed) AS coverage
FROM apps
WINDOW w AS (ORDER BY row_count DESC, appid)
