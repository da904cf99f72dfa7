WITH RECURSIVE visits AS MATERIALIZED (
    SELECT DISTINCT userid, appid FROM stored_transactions JOIN merchants USING (appid)
), subsets AS (
    SELECT userid, appid AS greatest_appid, appid::VARCHAR AS appids, 1 AS set_size FROM visits
    UNION ALL
    SELECT s.userid, v.appid, s.appids || ',' || v.appid, s.set_size + 1
    FROM subsets s JOIN visits v ON v.userid = s.userid AND v.appid > s.greatest_appid
    WHERE s.set_size < 4
)
SELECT appids, set_size, count(*) AS user_count, count(*) / (SELECT count(DISTINCT userid) FROM visits) AS support
FROM subsets
WHERE set_size >= 2
GROUP BY appids, set_size
HAVING count(*) >= 3 AND 100 * count(*) >= (SELECT count(DISTINCT userid) FROM visits)
