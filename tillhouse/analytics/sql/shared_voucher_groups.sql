WITH RECURSIVE claims AS MATERIALIZED (
    SELECT vouchercode, userid
    FROM (SELECT vouchercode, userid FROM promo_feed UNION SELECT vouchercode, userid FROM stored_promotions)
    WHERE vouchercode IS NOT NULL AND userid IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY vouchercode) > 1
), reachable AS (
    SELECT userid, userid AS other FROM claims
    UNION
    SELECT r.userid, theirs.userid
    FROM reachable r JOIN claims own ON own.userid = r.other JOIN claims theirs USING (vouchercode)
)
SELECT userid, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM claims c WHERE c.userid = r.userid) AS shared_codes
FROM reachable r
GROUP BY userid
