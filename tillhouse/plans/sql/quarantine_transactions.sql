WITH records AS (
    SELECT *, count(*) AS copies FROM trans_feed GROUP BY ALL
), checked AS (
    SELECT *,
           CASE WHEN transid IS NULL OR transstatus IS NULL OR userid IS NULL OR transactiontime IS NULL
                     OR appid IS NULL OR transtype IS NULL OR amount IS NULL THEN 'null_required'
                WHEN length(rtrim(transid, ' ')) > 64 THEN 'too_long'
                WHEN NOT abs(amount) < 9999999999.995::DOUBLE THEN 'bad_amount'
                WHEN transtype NOT IN (SELECT transtype FROM trans_types) THEN 'unknown_type' END AS fault
    FROM records
), rivalled AS (
    SELECT *, count(*) FILTER (fault IS NULL) OVER (PARTITION BY transid, batch_date) AS variants FROM checked
), judged AS (
    SELECT * EXCLUDE (fault, variants),
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN transid IN (SELECT transid FROM stored_transactions)
                     OR EXISTS (FROM rivalled e WHERE e.transid = r.transid AND e.batch_date < r.batch_date
                                                  AND e.variants = 1) THEN 'already_stored'
                WHEN variants > 1 THEN 'key_clash' END AS reason
    FROM rivalled r
)
SELECT * FROM judged WHERE reason IS NOT NULL
