WITH events AS (
    SELECT DISTINCT transid, userid, transactiontime FROM trans_feed
    WHERE transid IS NOT NULL AND userid IS NOT NULL AND transactiontime IS NOT NULL
), marked AS (
    SELECT *, transactiontime > lag(transactiontime) OVER (PARTITION BY userid ORDER BY transactiontime)
                                + INTERVAL 30 MINUTE AS after_pause
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userid ORDER BY transactiontime) AS session_no
    FROM marked
)
SELECT userid, min(transactiontime) AS session_start, max(transactiontime) AS session_end, count(*) AS event_count
FROM numbered
GROUP BY userid, session_no
