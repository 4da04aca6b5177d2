-- spend_quarantine: reference result over the feed tables, for comparison in tests.
WITH deliveries AS (
    SELECT 'meta' AS platform, campaign_id, "date" AS spend_date, campaign_name,
           CAST(impressions AS INTEGER) AS impressions, CAST(clicks AS INTEGER) AS clicks,
           CAST(CAST(spend_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS spend_usd, extracted_at
    FROM meta_ads_raw
    UNION ALL
    SELECT 'google', ad_group_id, report_date, ad_group_name, CAST(imps AS INTEGER), CAST(clks AS INTEGER),
           CAST(CAST(cost_usd AS VARCHAR) AS DECIMAL(12,2)), extracted_at
    FROM google_ads_raw
),
labelled AS (
    SELECT platform, campaign_id, spend_date, extracted_at, impressions, clicks, spend_usd,
           list_sort(list_filter([
               CASE WHEN campaign_id IS NULL THEN 'null_campaign_id' END,
               CASE WHEN spend_date IS NULL THEN 'null_spend_date' END,
               CASE WHEN spend_usd IS NULL THEN 'null_spend' END,
               CASE WHEN impressions IS NULL THEN 'null_impressions' END,
               CASE WHEN clicks IS NULL THEN 'null_clicks' END,
               CASE WHEN spend_usd < 0 THEN 'negative_spend' END,
               CASE WHEN spend_date < DATE '2024-01-01' OR spend_date > DATE '2026-12-31' THEN 'date_outside_calendar' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM deliveries
)
SELECT * FROM labelled WHERE len(reasons) > 0
