-- account_delivery_freshness: reference result over the feed tables, for comparison in tests.
WITH per_account AS (
    SELECT account_id, count(*) AS rows, count(DISTINCT campaign_id) AS campaigns, max("date") AS last_spend_date,
           max(extracted_at) AS last_extracted_at
    FROM meta_ads_raw WHERE account_id IS NOT NULL GROUP BY account_id
),
aged AS (
    SELECT *, CAST(trunc((epoch_us(TIMESTAMP '2025-01-01 06:00:00') - epoch_us(last_extracted_at)) / 1000000.0) AS BIGINT) AS age_s FROM per_account
)
SELECT account_id, rows, campaigns, last_spend_date, last_extracted_at, age_s,
       CASE WHEN age_s > 49 * 3600 THEN 'error' WHEN age_s > 25 * 3600 THEN 'warn' ELSE 'pass' END AS status
FROM aged
