WITH records AS (
    SELECT userid, updatedtime, max(profilelevel) AS level
    FROM (SELECT userid, updatedtime, profilelevel FROM stored_users
          UNION ALL
          SELECT userid, updatedtime, profilelevel FROM user_feed)
    WHERE userid IS NOT NULL AND updatedtime IS NOT NULL AND profilelevel IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT * FROM records QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY updatedtime)
), moves AS (
    SELECT userid, lag(level) OVER w AS from_level, level AS to_level,
           updatedtime::DATE - lag(updatedtime::DATE) OVER w AS stay
    FROM runs
    WINDOW w AS (PARTITION BY userid ORDER BY updatedtime)
)
SELECT from_level, to_level, count(*) AS move_count, count(DISTINCT userid) AS user_count,
       median(stay)::DOUBLE AS median_days
FROM moves
WHERE from_level IS NOT NULL
GROUP BY ALL
