WITH labels AS (
    SELECT 'gender_codes' AS table_name, 'gender' AS code_name, 'gendername' AS label_name,
           gender AS code, gendername AS label
    FROM gender_codes
    UNION ALL SELECT 'merchants', 'appid', 'appname', * FROM merchants
    UNION ALL SELECT 'profile_levels', 'profilelevel', 'profilelevelname', * FROM profile_levels
    UNION ALL SELECT 'trans_types', 'transtype', 'transtypename', * FROM trans_types
), checked AS (
    -- One list of findings per stored row. A repeated key is found once, at its second row.
    SELECT table_name, [
        IF(code IS NULL, code_name || ' null_required', NULL),
        IF(count(code) OVER (PARTITION BY table_name, code ROWS UNBOUNDED PRECEDING) = 2,
           code_name || ' repeated_key', NULL),
        IF(label IS NULL, label_name || ' null_required', NULL),
        IF(length(rtrim(label, ' ')) > 64, label_name || ' too_long', NULL)] AS findings
    FROM labels
    UNION ALL
    SELECT 'campaigns', [
        IF(campaignid IS NULL, 'campaignid null_required', NULL),
        IF(count(campaignid) OVER (PARTITION BY campaignid ROWS UNBOUNDED PRECEDING) = 2,
           'campaignid repeated_key', NULL),
        IF(expiredate IS NULL, 'expiredate null_required', NULL),
        IF(expiretime IS NULL, 'expiretime null_required', NULL)]
    FROM campaigns
    UNION ALL
    SELECT 'stored_promotions', [
        IF(vouchercode IS NULL, 'vouchercode null_required', NULL),
        IF(length(rtrim(vouchercode, ' ')) > 64, 'vouchercode too_long', NULL),
        IF(count(vouchercode) OVER (PARTITION BY vouchercode ROWS UNBOUNDED PRECEDING) = 2,
           'vouchercode repeated_key', NULL),
        IF(userid IS NULL, 'userid null_required', NULL),
        IF(status IS NULL, 'status null_required', NULL),
        IF(length(rtrim(status, ' ')) > 32, 'status too_long', NULL),
        CASE WHEN campaignid IS NULL THEN 'campaignid null_required'
             WHEN campaignid NOT IN (SELECT campaignid FROM campaigns) THEN 'campaignid unknown_campaign' END,
        IF(promotime IS NULL, 'promotime null_required', NULL)]
    FROM stored_promotions
    UNION ALL
    SELECT 'stored_users', [
        IF(userid IS NULL, 'userid null_required', NULL),
        IF(count(userid) OVER (PARTITION BY userid ROWS UNBOUNDED PRECEDING) = 2, 'userid repeated_key', NULL),
        IF(profilelevel IS NOT NULL AND profilelevel NOT IN (SELECT profilelevel FROM profile_levels),
           'profilelevel unknown_level', NULL),
        IF(length(rtrim(gender, ' ')) > 32, 'gender too_long', NULL),
        IF(updatedtime IS NULL, 'updatedtime null_required', NULL),
        IF(length(rtrim(vouchercode, ' ')) > 64, 'vouchercode too_long', NULL),
        IF(count(vouchercode) OVER (PARTITION BY vouchercode ROWS UNBOUNDED PRECEDING) = 2,
           'vouchercode repeated_key', NULL),
        IF(vouchercode IS NOT NULL AND vouchercode NOT IN (SELECT vouchercode FROM stored_promotions),
           'vouchercode unknown_voucher', NULL)]
    FROM stored_users
    UNION ALL
    SELECT 'stored_transactions', [
        IF(transid IS NULL, 'transid null_required', NULL),
        IF(length(rtrim(transid, ' ')) > 64, 'transid too_long', NULL),
        IF(count(transid) OVER (PARTITION BY transid ROWS UNBOUNDED PRECEDING) = 2, 'transid repeated_key', NULL),
        IF(transstatus IS NULL, 'transstatus null_required', NULL),
        IF(userid IS NULL, 'userid null_required', NULL),
        IF(transactiontime IS NULL, 'transactiontime null_required', NULL),
        IF(appid IS NULL, 'appid null_required', NULL),
        CASE WHEN transtype IS NULL THEN 'transtype null_required'
             WHEN transtype NOT IN (SELECT transtype FROM trans_types) THEN 'transtype unknown_type' END,
        IF(amount IS NULL, 'amount null_required', NULL)]
    FROM stored_transactions
)
SELECT table_name, count(findings) AS row_count, coalesce(sum(list_count(findings)), 0)::BIGINT AS violation_count,
       list_aggregate(list_sort(list_distinct(flatten(list(findings)))), 'string_agg', ',') AS broken_rules
FROM (SELECT unnest(['gender_codes', 'merchants', 'profile_levels', 'trans_types', 'campaigns', 'stored_promotions',
                     'stored_users', 'stored_transactions']) AS table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
