SELECT u.userid, u.birthdate, u.profilelevel, g.gendername AS gender, u.updatedtime, u.batch_date,
       count(*) OVER (PARTITION BY u.userid) AS rows_seen
FROM user_feed u
JOIN gender_codes g ON g.gender = u.gender
WHERE u.userid IS NOT NULL AND u.updatedtime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY u.userid
    ORDER BY u.updatedtime DESC, u.batch_date, u.birthdate DESC NULLS LAST,
             u.profilelevel DESC NULLS LAST, u.gender DESC
) = 1
