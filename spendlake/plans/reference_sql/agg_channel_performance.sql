-- agg_channel_performance: reference result over the feed tables, for comparison in tests.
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
stg_spend AS (
    SELECT campaign_id, campaign_name, spend_date, impressions, clicks, spend_usd, platform,
           TIMESTAMP '2025-01-01 06:00:00' AS _bronze_loaded_at
    FROM deliveries
),
fct AS (
    SELECT md5(concat_ws('-', coalesce(CAST(platform AS VARCHAR), '__null__'), coalesce(CAST(campaign_id AS VARCHAR), '__null__'), coalesce(CAST(spend_date AS VARCHAR), '__null__'))) AS spend_key, md5(concat_ws('-', coalesce(CAST(platform AS VARCHAR), '__null__'), coalesce(CAST(campaign_id AS VARCHAR), '__null__'))) AS campaign_key,
           spend_date AS date_key, platform, impressions, clicks, spend_usd,
           CASE WHEN clicks > 0 THEN CAST(CAST(sign(spend_usd) * ((2 * abs(CAST(spend_usd * 100 AS HUGEINT)) * 100 + clicks) // (2 * CAST(clicks AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS cpc_usd, CASE WHEN impressions > 0 THEN CAST(CAST(sign(clicks) * ((2 * abs(CAST(clicks AS HUGEINT)) * 1000000 + impressions) // (2 * CAST(impressions AS HUGEINT))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(10,6)) ELSE CAST(0 AS DECIMAL(10,6)) END AS ctr
    FROM stg_spend
),
dim_campaign AS (
    SELECT md5(concat_ws('-', coalesce(CAST(platform AS VARCHAR), '__null__'), coalesce(CAST(campaign_id AS VARCHAR), '__null__'))) AS campaign_key, campaign_id, campaign_name, platform,
           min(spend_date) AS first_seen_date, max(spend_date) AS last_seen_date
    FROM stg_spend GROUP BY platform, campaign_id, campaign_name
),
dim_date AS (
    SELECT CAST(d AS DATE) AS date_key, CAST(d AS DATE) AS date_day
    FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
),
mart AS (
    SELECT dd.date_day, CAST(year(dd.date_day) AS INTEGER) AS year, CAST(quarter(dd.date_day) AS INTEGER) AS quarter, CAST(month(dd.date_day) AS INTEGER) AS month, CAST(weekofyear(dd.date_day) AS INTEGER) AS iso_week, dayofweek(dd.date_day) IN (0, 6) AS is_weekend, dc.platform, cm.channel_name, cm.channel_group,
           count(DISTINCT f.campaign_key) AS active_campaigns,
           CAST(sum(f.impressions) AS BIGINT) AS total_impressions,
           CAST(sum(f.clicks) AS BIGINT) AS total_clicks,
           CAST(sum(f.spend_usd) AS DECIMAL(14,2)) AS total_spend_usd
    FROM fct f
    JOIN dim_campaign dc ON f.campaign_key = dc.campaign_key
    JOIN dim_date dd ON f.date_key = dd.date_key
    LEFT JOIN channel_mapping cm ON dc.platform = cm.platform
    GROUP BY ALL
)
SELECT date_day, year, quarter, month, iso_week, is_weekend, platform, channel_name, channel_group,
       active_campaigns, total_impressions, total_clicks, total_spend_usd,
       CASE WHEN total_impressions > 0 THEN CAST(CAST(sign(total_clicks) * ((2 * abs(CAST(total_clicks AS HUGEINT)) * 1000000 + total_impressions) // (2 * CAST(total_impressions AS HUGEINT))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(10,6)) ELSE CAST(0 AS DECIMAL(10,6)) END AS ctr, CASE WHEN total_clicks > 0 THEN CAST(CAST(sign(total_spend_usd) * ((2 * abs(CAST(total_spend_usd * 100 AS HUGEINT)) * 100 + total_clicks) // (2 * CAST(total_clicks AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS cpc_usd
FROM mart
