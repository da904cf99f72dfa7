WITH records AS (
    SELECT userid, updatedtime, max(profilelevel) AS profilelevel
    FROM (SELECT userid, updatedtime, profilelevel FROM stored_users
          UNION ALL
          SELECT userid, updatedtime, profilelevel FROM user_feed)
    WHERE userid IS NOT NULL AND updatedtime IS NOT NULL
    GROUP BY ALL
)
SELECT t.transid, t.userid, t.transactiontime, t.batch_date, r.profilelevel, r.updatedtime AS profile_time
FROM trans_feed t
ASOF LEFT JOIN records r ON r.userid = t.userid AND r.updatedtime <= t.transactiontime
