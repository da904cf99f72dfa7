SELECT vouchercode, userid, status, campaignid, promotime, promotime::DATE AS event_date,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch, count(*) AS deliveries
FROM promo_feed
GROUP BY ALL
