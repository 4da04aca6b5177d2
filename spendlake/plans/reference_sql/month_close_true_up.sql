-- month_close_true_up: reference result over the feed tables, for comparison in tests.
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
landed AS (
    SELECT DISTINCT *, CAST(last_day(spend_date) + 4 AS TIMESTAMP) AS closed_at FROM deliveries
    WHERE campaign_id IS NOT NULL AND spend_date IS NOT NULL
),
booked AS (
    SELECT * FROM landed WHERE extracted_at <= closed_at
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY platform, campaign_id, spend_date)
        AND count(*) OVER (PARTITION BY platform, campaign_id, spend_date, extracted_at) = 1
),
paired AS (
    SELECT platform, spend_date, c.extracted_at IS NOT NULL AS is_current, b.extracted_at IS NOT NULL AS is_booked,
           c.spend_usd AS now_usd, b.spend_usd AS then_usd
    FROM current_spend c FULL JOIN booked b USING (platform, campaign_id, spend_date)
)
SELECT platform, CAST(year(spend_date) AS INTEGER) AS year, CAST(month(spend_date) AS INTEGER) AS month,
       CAST(last_day(any_value(spend_date)) + 4 AS TIMESTAMP) AS closed_at,
       coalesce(sum(then_usd), 0) AS booked_spend_usd, coalesce(sum(now_usd), 0) AS current_spend_usd,
       coalesce(sum(now_usd), 0) - coalesce(sum(then_usd), 0) AS true_up_usd,
       count(*) FILTER (is_current AND NOT is_booked) AS late_campaign_days,
       count(*) FILTER (is_current AND is_booked AND now_usd IS DISTINCT FROM then_usd) AS restated_campaign_days
FROM paired GROUP BY 1, 2, 3
