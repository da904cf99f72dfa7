SELECT t.transid, t.userid, t.transactiontime, t.appid, t.amount, m.appname, y.transtypename,
       u.gender, u.birthdate, l.profilelevelname, u.userid IS NOT NULL AS known_user
FROM stored_transactions t
LEFT JOIN merchants m ON m.appid = t.appid
LEFT JOIN trans_types y ON y.transtype = t.transtype
LEFT JOIN stored_users u ON u.userid = t.userid
LEFT JOIN profile_levels l ON l.profilelevel = u.profilelevel
