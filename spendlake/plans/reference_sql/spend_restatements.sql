-- spend_restatements: reference result over the feed tables, for comparison in tests.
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
keyed AS (SELECT * FROM deliveries WHERE campaign_id IS NOT NULL AND spend_date IS NOT NULL),
per_key AS (
    SELECT platform, campaign_id, spend_date, count(DISTINCT extracted_at) AS deliveries,
           min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
           count(DISTINCT (impressions, clicks, spend_usd)) AS variants
    FROM keyed GROUP BY ALL
),
at_time AS (
    SELECT platform, campaign_id, spend_date, extracted_at, count(DISTINCT (impressions, clicks, spend_usd)) AS v, any_value(spend_usd) AS s
    FROM keyed GROUP BY ALL
)
SELECT p.platform, p.campaign_id, p.spend_date, p.deliveries, p.first_extracted_at, p.last_extracted_at,
       f.s AS first_spend_usd, l.s AS last_spend_usd, CAST(l.s - f.s AS DECIMAL(13,2)) AS spend_change_usd
FROM per_key p
JOIN at_time f ON f.platform = p.platform AND f.campaign_id = p.campaign_id AND f.spend_date = p.spend_date AND f.extracted_at = p.first_extracted_at
JOIN at_time l ON l.platform = p.platform AND l.campaign_id = p.campaign_id AND l.spend_date = p.spend_date AND l.extracted_at = p.last_extracted_at
WHERE p.deliveries >= 2 AND p.variants > 1 AND f.v = 1 AND l.v = 1
