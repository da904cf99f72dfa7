WITH batches AS (
    SELECT 'users' AS feed, batch_date FROM user_feed
    UNION SELECT 'promotions', batch_date FROM promo_feed
    UNION SELECT 'transactions', batch_date FROM trans_feed
), repairs AS (
    SELECT *, 2 AS delivery FROM feed_repairs SEMI JOIN batches USING (feed, batch_date)
), users AS (
    SELECT *, coalesce(
        userid IS NOT NULL AND updatedtime IS NOT NULL
        AND gender IN (SELECT gender FROM gender_codes WHERE length(rtrim(gendername, ' ')) <= 32)
        AND (profilelevel IS NULL OR profilelevel IN (SELECT profilelevel FROM profile_levels)), false) AS valid
    FROM (SELECT userid, profilelevel, gender, updatedtime, batch_date, 1 AS delivery FROM user_feed
          UNION ALL SELECT userid, profilelevel, gender, updatedtime, batch_date, delivery FROM repairs WHERE feed = 'users')
), promotions AS (
    SELECT *, coalesce(
        length(rtrim(vouchercode, ' ')) <= 64 AND length(rtrim(status, ' ')) <= 32 AND userid IS NOT NULL
        AND promotime IS NOT NULL AND campaignid IN (SELECT campaignid FROM campaigns), false) AS valid
    FROM (SELECT *, 1 AS delivery FROM promo_feed UNION ALL BY NAME
          SELECT vouchercode, userid, status, campaignid, promotime, batch_date, delivery
          FROM repairs WHERE feed = 'promotions')
), transactions AS (
    SELECT *, coalesce(
        length(rtrim(transid, ' ')) <= 64 AND transstatus IS NOT NULL AND userid IS NOT NULL
        AND transactiontime IS NOT NULL AND appid IS NOT NULL AND abs(amount) < 9999999999.995::DOUBLE
        AND transtype IN (SELECT transtype FROM trans_types), false) AS valid
    FROM (SELECT *, 1 AS delivery FROM trans_feed UNION ALL BY NAME
          SELECT transid, transstatus, userid, transactiontime, appid, transtype, amount, pmcid, batch_date, delivery
          FROM repairs WHERE feed = 'transactions')
), written AS (
    SELECT 'users' AS feed, batch_date, delivery
    FROM (SELECT userid, delivery, batch_date, max(updatedtime) AS newest FROM users WHERE valid GROUP BY ALL)
    QUALIFY coalesce(newest > max(newest) OVER (
        PARTITION BY userid ORDER BY delivery, batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
    UNION ALL
    SELECT 'promotions', batch_date, delivery
    FROM (SELECT vouchercode, delivery, batch_date FROM (SELECT DISTINCT * FROM promotions WHERE valid)
          GROUP BY ALL HAVING count(*) = 1) ANTI JOIN stored_promotions USING (vouchercode)
    QUALIFY row_number() OVER (PARTITION BY vouchercode ORDER BY delivery, batch_date) = 1
    UNION ALL
    SELECT 'transactions', batch_date, delivery
    FROM (SELECT transid, delivery, batch_date FROM (SELECT DISTINCT * FROM transactions WHERE valid)
          GROUP BY ALL HAVING count(*) = 1) ANTI JOIN stored_transactions USING (transid)
    QUALIFY row_number() OVER (PARTITION BY transid ORDER BY delivery, batch_date) = 1
)
SELECT feed, batch_date, count(valid) AS rows_read, count(*) FILTER (valid) AS rows_valid,
       count(*) FILTER (valid IS NULL) AS rows_written, count(valid) FILTER (delivery = 2) AS repairs_read,
       count(*) FILTER (valid IS NULL AND delivery = 2) AS repairs_written
FROM (SELECT 'users' AS feed, batch_date, delivery, valid FROM users
      UNION ALL SELECT 'promotions', batch_date, delivery, valid FROM promotions
      UNION ALL SELECT 'transactions', batch_date, delivery, valid FROM transactions
      UNION ALL SELECT *, NULL FROM written)
GROUP BY ALL
