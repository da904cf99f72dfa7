WITH forms AS (
    SELECT vouchercode,
           translate(trim(vouchercode, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form
    FROM stored_promotions
), outcomes AS (
    SELECT *, CASE WHEN vouchercode = form THEN 'unchanged'
                   WHEN count(*) OVER (PARTITION BY form) > 1 THEN 'blocked'
                   ELSE 'changed' END AS outcome
    FROM forms
)
SELECT u.userid, u.vouchercode AS old_vouchercode,
       CASE WHEN o.outcome = 'changed' THEN o.form ELSE u.vouchercode END AS vouchercode,
       coalesce(o.outcome, 'dangling') AS outcome
FROM stored_users u
LEFT JOIN outcomes o ON o.vouchercode = u.vouchercode
WHERE u.vouchercode IS NOT NULL
