SELECT batch_date,
       row_number() OVER (
           PARTITION BY batch_date
           ORDER BY userid NULLS LAST, updatedtime NULLS LAST, birthdate NULLS LAST,
                    profilelevel NULLS LAST, gender NULLS LAST
       ) AS row_no,
       userid, birthdate, profilelevel, gender, updatedtime
FROM user_feed
QUALIFY row_no <= 20
