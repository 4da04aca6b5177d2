-- campaign_spend_anomalies: reference result over the feed tables, for comparison in tests.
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
base AS (SELECT * FROM current_spend WHERE spend_usd IS NOT NULL),
scored AS (
    SELECT a.platform, a.campaign_id, a.spend_date, a.spend_usd, count(b.spend_usd) AS baseline_rows,
           avg(CAST(b.spend_usd AS DOUBLE)) AS trailing_mean, stddev_pop(CAST(b.spend_usd AS DOUBLE)) AS trailing_sd
    FROM base a JOIN base b ON a.platform = b.platform AND a.campaign_id = b.campaign_id
     AND b.spend_date BETWEEN a.spend_date - INTERVAL 28 DAY AND a.spend_date - INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT *, (CAST(spend_usd AS DOUBLE) - trailing_mean) / trailing_sd AS z FROM scored
WHERE baseline_rows >= 7 AND trailing_sd > 0 AND abs(CAST(spend_usd AS DOUBLE) - trailing_mean) > 3 * trailing_sd
