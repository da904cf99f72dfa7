WITH RECURSIVE feed_rows AS MATERIALIZED (
    SELECT 'promotions' AS feed, batch_date, vouchercode AS row_key, NOT coalesce(
        length(rtrim(vouchercode, ' ')) <= 64 AND length(rtrim(status, ' ')) <= 32 AND userid IS NOT NULL
        AND promotime IS NOT NULL AND campaignid IN (SELECT campaignid FROM campaigns)
        AND vouchercode NOT IN (SELECT vouchercode FROM stored_promotions)
        AND count(*) OVER (PARTITION BY vouchercode, batch_date) = 1, false) AS flawed
    FROM promo_feed
    UNION ALL
    SELECT 'transactions', batch_date, transid, NOT coalesce(
        length(rtrim(transid, ' ')) <= 64 AND transstatus IS NOT NULL AND userid IS NOT NULL
        AND transactiontime IS NOT NULL AND appid IS NOT NULL AND abs(amount) < 9999999999.995::DOUBLE
        AND transtype IN (SELECT transtype FROM trans_types)
        AND transid NOT IN (SELECT transid FROM stored_transactions)
        AND count(*) OVER (PARTITION BY transid, batch_date) = 1, false)
    FROM trans_feed
), deliveries AS MATERIALIZED (
    SELECT feed, row_key, list(DISTINCT batch_date) AS days FROM feed_rows GROUP BY ALL
), batches AS MATERIALIZED (
    SELECT feed, batch_date, count(*) AS rows_read, list({'flawed': flawed, 'days': days}) AS members,
           row_number() OVER (PARTITION BY feed ORDER BY batch_date) AS step
    FROM feed_rows LEFT JOIN deliveries USING (feed, row_key)
    GROUP BY feed, batch_date
), loads AS (
    SELECT feed, 0::BIGINT AS step, 0::BIGINT AS rows_faulty, table_rows, []::DATE[] AS accepted_days
    FROM (VALUES ('promotions', (SELECT count(*) FROM stored_promotions)),
                 ('transactions', (SELECT count(*) FROM stored_transactions))) AS starts(feed, table_rows)
    UNION ALL
    SELECT feed, step, faulty, table_rows + IF(faulty = 0, rows_read, 0),
           IF(faulty = 0, list_append(accepted_days, batch_date), accepted_days)
    FROM (SELECT b.*, l.table_rows, l.accepted_days,
                 len(list_filter(b.members, lambda m: m.flawed OR list_has_any(m.days, l.accepted_days))) AS faulty
          FROM loads l JOIN batches b ON b.feed = l.feed AND b.step = l.step + 1)
)
SELECT feed, batch_date, rows_read, rows_faulty, rows_faulty = 0 AS accepted, table_rows
FROM batches JOIN loads USING (feed, step)
