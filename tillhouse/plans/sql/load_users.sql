WITH winners AS (
    SELECT u.userid, u.birthdate, u.profilelevel, g.gendername AS gender, u.updatedtime
    FROM user_feed u
    JOIN gender_codes g ON g.gender = u.gender
    WHERE u.userid IS NOT NULL AND u.updatedtime IS NOT NULL
      AND (u.profilelevel IS NULL OR u.profilelevel IN (SELECT profilelevel FROM profile_levels))
    QUALIFY row_number() OVER (
        PARTITION BY u.userid
        ORDER BY u.updatedtime DESC, u.batch_date, u.birthdate DESC NULLS LAST,
                 u.profilelevel DESC NULLS LAST, u.gender DESC
    ) = 1
), written AS (
    SELECT w.*, s.vouchercode, TIMESTAMP '2024-04-01' AS modifieddate
    FROM winners w
    LEFT JOIN stored_users s ON s.userid = w.userid
    WHERE s.userid IS NULL OR w.updatedtime > s.updatedtime
)
SELECT * FROM written
UNION ALL
SELECT * FROM stored_users WHERE userid NOT IN (SELECT userid FROM written)
