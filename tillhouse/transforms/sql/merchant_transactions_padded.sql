SELECT t.transid, t.transstatus, t.userid, t.transactiontime, m.appid, t.transtype, t.amount, t.pmcid, t.batch_date
FROM trans_feed t
RIGHT JOIN merchants m ON m.appid = t.appid
