SELECT * FROM trans_feed WHERE appid IN (SELECT appid FROM merchants)
