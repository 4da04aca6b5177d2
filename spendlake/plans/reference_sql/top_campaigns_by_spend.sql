-- top_campaigns_by_spend: reference result over the feed tables, for comparison in tests.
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
monthly AS (
    SELECT platform, CAST(year(spend_date) AS INTEGER) AS year, CAST(month(spend_date) AS INTEGER) AS month, campaign_id,
           CAST(sum(spend_usd) AS DECIMAL(14,2)) AS total_spend_usd
    FROM current_spend GROUP BY ALL HAVING sum(spend_usd) IS NOT NULL
)
SELECT platform, year, month, CAST(rank AS INTEGER) AS rank, campaign_id, total_spend_usd
FROM (SELECT *, row_number() OVER (PARTITION BY platform, year, month ORDER BY total_spend_usd DESC, campaign_id ASC) AS rank FROM monthly)
WHERE rank <= 10
