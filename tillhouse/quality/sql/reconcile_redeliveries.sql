SELECT f.transid, f.batch_date,
       nullif(concat_ws(',',
           IF(f.transstatus IS DISTINCT FROM s.transstatus, 'transstatus', NULL),
           IF(f.userid IS DISTINCT FROM s.userid, 'userid', NULL),
           IF(f.transactiontime IS DISTINCT FROM s.transactiontime, 'transactiontime', NULL),
           IF(f.appid IS DISTINCT FROM s.appid, 'appid', NULL),
           IF(f.transtype IS DISTINCT FROM s.transtype, 'transtype', NULL),
           IF(f.cents IS DISTINCT FROM s.amount, 'amount', NULL),
           IF(f.pmcid IS DISTINCT FROM s.pmcid, 'pmcid', NULL)), '') AS differences,
       f.cents AS feed_amount, s.amount AS stored_amount
FROM (SELECT *, CASE WHEN abs(amount) < 9999999999.995::DOUBLE THEN amount::VARCHAR::DECIMAL(12, 2) END AS cents
      FROM trans_feed) f
JOIN stored_transactions s ON s.transid = f.transid
