WITH newest AS (
    SELECT batch_date, userid, max(updatedtime) AS updatedtime FROM user_feed GROUP BY ALL
)
SELECT n.userid, u.birthdate, u.profilelevel, u.gender, n.updatedtime, n.batch_date
FROM user_feed u
RIGHT JOIN newest n ON n.batch_date = u.batch_date AND n.userid = u.userid AND n.updatedtime = u.updatedtime
