WITH campaign_lines AS (
    SELECT string_split(line_text[2:-2], chr(9)) AS fields, regexp_full_match(line_text,
        '"-?\d+\t(-?\d+)?\t\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\t-?\d+"') AS well_formed
    FROM source_lines
    WHERE file_path = 'configs/campaign.csv'
    QUALIFY line_no > min(line_no) OVER ()
), incoming AS (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS campaignid
    FROM campaign_lines
    WHERE well_formed AND (fields[2] = '' OR TRY_CAST(fields[2] AS BIGINT) IS NOT NULL)
      AND year(TRY_CAST(fields[3] AS TIMESTAMP)) >= 1 AND TRY_CAST(fields[4] AS BIGINT) IS NOT NULL
)
SELECT campaignid,
       CASE WHEN campaignid IN (SELECT campaignid FROM campaigns) THEN 'stored'
            WHEN campaignid IN (SELECT campaignid FROM incoming) THEN 'incoming'
            ELSE 'missing' END AS parent_state,
       count(*) AS row_count, min(batch_date) AS first_batch
FROM promo_feed
WHERE campaignid IS NOT NULL
GROUP BY campaignid
