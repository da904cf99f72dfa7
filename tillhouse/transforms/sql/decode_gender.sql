SELECT u.userid, u.birthdate, u.profilelevel, g.gendername AS gender, u.updatedtime, u.batch_date,
       CASE WHEN u.gender IS NULL THEN 'missing' WHEN g.gender IS NULL THEN 'unknown' END AS gender_fault
FROM user_feed u
LEFT JOIN gender_codes g ON g.gender = u.gender
