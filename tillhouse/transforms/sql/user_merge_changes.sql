WITH batches AS (
    SELECT batch_date, userid, count(*) AS batch_rows, max(updatedtime) AS updatedtime
    FROM user_feed
    WHERE userid IS NOT NULL AND updatedtime IS NOT NULL
    GROUP BY ALL
), known AS (
    SELECT userid, updatedtime, batch_date FROM batches
    UNION ALL
    SELECT userid, updatedtime, NULL FROM stored_users
), compared AS (
    SELECT b.batch_date, b.userid, b.batch_rows, b.updatedtime, max(k.updatedtime) AS previous_time
    FROM batches b
    LEFT JOIN known k ON k.userid = b.userid AND coalesce(k.batch_date < b.batch_date, true)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN previous_time IS NULL THEN 'insert'
            WHEN updatedtime > previous_time THEN 'update'
            WHEN updatedtime = previous_time THEN 'tie'
            ELSE 'stale' END AS merge_action
FROM compared
