SELECT 'merchants' AS table_name, appid AS code, appname AS code_name FROM merchants
UNION ALL BY NAME
SELECT 'profile_levels' AS table_name, profilelevel AS code, profilelevelname AS code_name FROM profile_levels
UNION ALL BY NAME
SELECT 'trans_types' AS table_name, transtype AS code, transtypename AS code_name FROM trans_types
UNION ALL BY NAME
SELECT 'campaigns' AS table_name, campaignid AS code, campaigntype, expiredate, expiretime,
       CASE WHEN micros >= epoch_us(TIMESTAMP '0001-01-01') AND micros < epoch_us(TIMESTAMP '10000-01-01')
            THEN make_timestamp(micros::BIGINT) END AS startdate,
       TIMESTAMP '2024-04-01' AS modifieddate
FROM (SELECT *, epoch_us(expiredate) - expiretime::HUGEINT * 1000000 AS micros FROM campaigns)
