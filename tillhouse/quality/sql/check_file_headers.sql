WITH files AS (
    SELECT file_path, split_part(file_path, '/', 1) AS feed,
           [IF(feed = 'promotions' AND n = 'time', 'promotime', n) FOR n IN given] AS names
    FROM (SELECT file_path, string_split(lower(arg_min(line_text, line_no)), chr(9)) AS given
          FROM source_lines GROUP BY file_path)
    WHERE regexp_full_match(file_path, '(users|promotions|transactions)/\d{4}-\d\d-\d\d/[^/]*\.csv')
      AND year(TRY_CAST(split_part(file_path, '/', 2) AS DATE)) >= 1
), headers(feed, expected) AS (
    VALUES ('users', ['userid', 'birthdate', 'profilelevel', 'gender', 'updatedtime']),
           ('promotions', ['userid', 'vouchercode', 'status', 'campaignid', 'promotime']),
           ('transactions', ['transid', 'transstatus', 'userid', 'transactiontime', 'appid', 'transtype',
                             'amount', 'pmcid'])
), compared AS (
    SELECT *,
           [n FOR n IN expected IF NOT list_contains(names, n)] AS missing,
           [n FOR n IN list_distinct(names) IF NOT list_contains(expected, n)] AS strange,
           [n FOR n IN list_distinct(names) IF len([m FOR m IN names IF m = n]) > 1] AS repeated
    FROM files JOIN headers USING (feed)
)
SELECT file_path, feed,
       list_aggregate(list_sort(missing), 'string_agg', ',') AS missing_names,
       list_aggregate(list_sort(strange), 'string_agg', ',') AS unknown_names,
       list_aggregate(list_sort(repeated), 'string_agg', ',') AS repeated_names,
       names = expected AS as_expected, len(strange) + len(repeated) = 0 AS readable
FROM compared
