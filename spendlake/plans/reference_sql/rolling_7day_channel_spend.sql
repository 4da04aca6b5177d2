-- rolling_7day_channel_spend: reference result over the feed tables, for comparison in tests.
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
span AS (SELECT platform, min(spend_date) AS lo, max(spend_date) AS hi FROM current_spend GROUP BY ALL),
days AS (SELECT platform, CAST(x AS DATE) AS date_day FROM span, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)),
win AS (
    SELECT d.platform, d.date_day,
           CAST(coalesce(sum(c.spend_usd), 0) AS DECIMAL(16,2)) AS spend_7d,
           CAST(coalesce(sum(c.impressions), 0) AS BIGINT) AS impressions_7d,
           CAST(coalesce(sum(c.clicks), 0) AS BIGINT) AS clicks_7d,
           count(DISTINCT c.campaign_id) AS active_campaigns_7d
    FROM days d LEFT JOIN current_spend c
      ON c.platform = d.platform AND c.spend_date BETWEEN d.date_day - INTERVAL 6 DAY AND d.date_day
    GROUP BY d.platform, d.date_day
)
SELECT platform, date_day, spend_7d, impressions_7d, clicks_7d, active_campaigns_7d,
       CASE WHEN impressions_7d > 0 THEN CAST(CAST(sign(clicks_7d) * ((2 * abs(CAST(clicks_7d AS HUGEINT)) * 1000000 + impressions_7d) // (2 * CAST(impressions_7d AS HUGEINT))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(10,6)) ELSE CAST(0 AS DECIMAL(10,6)) END AS ctr_7d, CASE WHEN clicks_7d > 0 THEN CAST(CAST(sign(spend_7d) * ((2 * abs(CAST(spend_7d * 100 AS HUGEINT)) * 100 + clicks_7d) // (2 * CAST(clicks_7d AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS cpc_7d
FROM win
