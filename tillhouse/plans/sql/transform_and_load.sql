WITH users AS (
    SELECT *, coalesce(
        userid IS NOT NULL AND updatedtime IS NOT NULL AND gender IN (SELECT gender FROM gender_codes)
        AND (profilelevel IS NULL OR profilelevel IN (SELECT profilelevel FROM profile_levels)), false) AS valid
    FROM user_feed
), promotions AS (
    SELECT *, coalesce(
        length(rtrim(vouchercode, ' ')) <= 64 AND length(rtrim(status, ' ')) <= 32 AND userid IS NOT NULL
        AND promotime IS NOT NULL AND campaignid IN (SELECT campaignid FROM campaigns), false) AS valid
    FROM promo_feed
), transactions AS (
    SELECT *, coalesce(
        length(rtrim(transid, ' ')) <= 64 AND transstatus IS NOT NULL AND userid IS NOT NULL
        AND transactiontime IS NOT NULL AND appid IS NOT NULL AND abs(amount) < 9999999999.995::DOUBLE
        AND transtype IN (SELECT transtype FROM trans_types), false) AS valid
    FROM trans_feed
), newest AS (
    SELECT userid, batch_date, max(updatedtime) AS updatedtime FROM users WHERE valid GROUP BY ALL
), written AS (
    SELECT 'users' AS feed, batch_date FROM newest n
    WHERE NOT EXISTS (FROM stored_users s WHERE s.userid = n.userid AND s.updatedtime >= n.updatedtime)
      AND NOT EXISTS (FROM newest e
                      WHERE e.userid = n.userid AND e.batch_date < n.batch_date AND e.updatedtime >= n.updatedtime)
    UNION ALL
    SELECT 'promotions', min(batch_date)
    FROM (SELECT vouchercode, batch_date FROM (SELECT DISTINCT * FROM promotions WHERE valid)
          GROUP BY ALL HAVING count(*) = 1)
    WHERE vouchercode NOT IN (SELECT vouchercode FROM stored_promotions)
    GROUP BY vouchercode
    UNION ALL
    SELECT 'transactions', min(batch_date)
    FROM (SELECT transid, batch_date FROM (SELECT DISTINCT * FROM transactions WHERE valid)
          GROUP BY ALL HAVING count(*) = 1)
    WHERE transid NOT IN (SELECT transid FROM stored_transactions)
    GROUP BY transid
), batches AS (
    SELECT feed, batch_date, count(*) AS rows_read, count(*) FILTER (valid) AS rows_valid
    FROM (SELECT 'users' AS feed, batch_date, valid FROM users
          UNION ALL SELECT 'promotions', batch_date, valid FROM promotions
          UNION ALL SELECT 'transactions', batch_date, valid FROM transactions)
    GROUP BY ALL
)
SELECT b.*, (SELECT count(*) FROM written w WHERE w.feed = b.feed AND w.batch_date = b.batch_date) AS rows_written
FROM batches b
