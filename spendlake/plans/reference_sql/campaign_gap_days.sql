-- campaign_gap_days: reference result over the feed tables, for comparison in tests.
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
span AS (SELECT platform, campaign_id, min(spend_date) AS lo, max(spend_date) AS hi FROM current_spend GROUP BY ALL),
days AS (SELECT platform, campaign_id, CAST(x AS DATE) AS gap_date FROM span, range(lo + INTERVAL 1 DAY, hi, INTERVAL 1 DAY) t(x))
SELECT d.* FROM days d
WHERE NOT EXISTS (SELECT 1 FROM current_spend c WHERE c.platform = d.platform AND c.campaign_id = d.campaign_id AND c.spend_date = d.gap_date)
