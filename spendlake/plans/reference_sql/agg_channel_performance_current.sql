-- agg_channel_performance_current: reference result over the feed tables, for comparison in tests.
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
current_spend AS (
    SELECT platform, campaign_id, spend_date, campaign_name, impressions, clicks, spend_usd, extracted_at
    FROM (SELECT DISTINCT * FROM deliveries WHERE campaign_id IS NOT NULL AND spend_date IS NOT NULL)
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY platform, campaign_id, spend_date)
        AND count(*) OVER (PARTITION BY platform, campaign_id, spend_date, extracted_at) = 1
),
daily AS (
    SELECT spend_date AS date_day, platform, count(DISTINCT campaign_id) AS active_campaigns,
           CAST(sum(impressions) AS BIGINT) AS total_impressions, CAST(sum(clicks) AS BIGINT) AS total_clicks,
           CAST(sum(spend_usd) AS DECIMAL(14,2)) AS total_spend_usd
    FROM current_spend WHERE spend_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
    GROUP BY ALL
)
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year, CAST(quarter(date_day) AS INTEGER) AS quarter, CAST(month(date_day) AS INTEGER) AS month, CAST(weekofyear(date_day) AS INTEGER) AS iso_week, dayofweek(date_day) IN (0, 6) AS is_weekend, d.platform, cm.channel_name, cm.channel_group, active_campaigns,
       total_impressions, total_clicks, total_spend_usd,
       CASE WHEN total_impressions > 0 THEN CAST(CAST(sign(total_clicks) * ((2 * abs(CAST(total_clicks AS HUGEINT)) * 1000000 + total_impressions) // (2 * CAST(total_impressions AS HUGEINT))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(10,6)) ELSE CAST(0 AS DECIMAL(10,6)) END AS ctr, CASE WHEN total_clicks > 0 THEN CAST(CAST(sign(total_spend_usd) * ((2 * abs(CAST(total_spend_usd * 100 AS HUGEINT)) * 100 + total_clicks) // (2 * CAST(total_clicks AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS cpc_usd
FROM daily d LEFT JOIN channel_mapping cm ON d.platform = cm.platform
