WITH lines AS (
    SELECT *, string_split(line_text, chr(9)) AS fields, string_split(lower(first(line_text) OVER w), chr(9)) AS names
    FROM source_lines
    WHERE regexp_full_match(file_path, '(users|promotions|transactions)/\d{4}-\d\d-\d\d/[^/]*\.csv')
      AND year(TRY_CAST(split_part(file_path, '/', 2) AS DATE)) >= 1
    WINDOW w AS (PARTITION BY file_path ORDER BY line_no)
    QUALIFY row_number() OVER w > 1 AND line_text <> ''
), cells AS (
    SELECT file_path, line_no, line_text, unnest(names) AS name, unnest(fields) AS field,
           generate_subscripts(names, 1) AS place
    FROM lines
    WHERE len(fields) = len(names)
)
SELECT file_path, line_no, 'field_count' AS reason, NULL::VARCHAR AS column_name, line_text
FROM lines
WHERE len(fields) <> len(names)
UNION ALL
SELECT file_path, line_no, 'bad_value', arg_min(name, place), line_text
FROM cells
WHERE field <> '' AND NOT coalesce(CASE
    WHEN name IN ('userid', 'profilelevel', 'gender', 'campaignid', 'transstatus', 'appid', 'transtype', 'pmcid')
        THEN regexp_full_match(field, '-?\d+') AND TRY_CAST(field AS BIGINT) IS NOT NULL
    WHEN name = 'amount' THEN regexp_full_match(field, '-?\d+(\.\d+)?')
    WHEN name = 'birthdate' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d') AND year(TRY_CAST(field AS DATE)) >= 1
    WHEN name IN ('updatedtime', 'promotime', 'transactiontime')
        THEN regexp_full_match(field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
             AND year(TRY_CAST(field AS TIMESTAMP)) >= 1
    ELSE true END, false)
GROUP BY file_path, line_no, line_text
