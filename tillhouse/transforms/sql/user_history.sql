WITH records AS (
    SELECT * FROM user_feed
    WHERE userid IS NOT NULL AND updatedtime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid, updatedtime
        ORDER BY batch_date, birthdate DESC NULLS LAST, profilelevel DESC NULLS LAST, gender DESC NULLS LAST
    ) = 1
), starts AS (
    SELECT * FROM records
    WINDOW w AS (PARTITION BY userid ORDER BY updatedtime)
    QUALIFY row_number() OVER w = 1
         OR birthdate IS DISTINCT FROM lag(birthdate) OVER w
         OR profilelevel IS DISTINCT FROM lag(profilelevel) OVER w
         OR gender IS DISTINCT FROM lag(gender) OVER w
)
SELECT userid, row_number() OVER w AS version_no, birthdate, profilelevel, gender,
       updatedtime AS valid_from, lead(updatedtime) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY userid ORDER BY updatedtime)
