-- recent_spend_completion: reference result over the feed tables, for comparison in tests.
WITH deliveries AS (
    SELECT 'meta' AS platform, campaign_id, "date" AS spend_date, campaign_name, impressions, clicks,
           CAST(CAST(spend_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS spend_usd, extracted_at
    FROM meta_ads_raw
    UNION
    SELECT 'google', ad_group_id, report_date, ad_group_name, imps, clks, CAST(CAST(cost_usd AS VARCHAR) AS DECIMAL(12,2)), extracted_at
    FROM google_ads_raw
),
-- Each day is looked at after so many days and 7 hours: recent ones at their own age, settled ones at every age and after 42 days.
looks AS (
    SELECT DATE '2024-09-30' - CAST(d AS INTEGER) AS spend_date, a AS age, CASE WHEN a = 42 THEN INTERVAL 42 DAY ELSE to_days(CAST(a AS INTEGER)) + INTERVAL 7 HOUR END AS lag
    FROM range(132) days(d), range(43) ages(a) WHERE d >= 42 OR d = a
),
known AS (
    SELECT platform, spend_date, age, sum(spend_usd) AS usd
    FROM (
        SELECT d.*, age FROM deliveries d JOIN looks USING (spend_date)
        WHERE campaign_id IS NOT NULL AND extracted_at <= CAST(spend_date + 1 AS TIMESTAMP) + lag
        QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY platform, campaign_id, spend_date, age)
            AND count(*) OVER (PARTITION BY platform, campaign_id, spend_date, age, extracted_at) = 1
    )
    GROUP BY ALL
),
settled AS (
    SELECT platform, age, CAST(sum(usd) AS DOUBLE) AS usd FROM known WHERE spend_date < DATE '2024-08-20' GROUP BY ALL
),
factors AS (
    SELECT s.platform, s.age, CASE WHEN s.usd > 0 THEN f.usd / s.usd END AS factor
    FROM settled s JOIN settled f ON f.platform = s.platform AND f.age = 42
)
SELECT p.platform, l.spend_date, CAST(coalesce(k.usd, 0) AS DECIMAL(14,2)) AS known_spend_usd, factor AS completion_factor,
       CAST(coalesce(k.usd, 0) AS DOUBLE) * factor AS expected_spend_usd
FROM (VALUES ('meta'), ('google')) p(platform) CROSS JOIN (FROM looks WHERE spend_date >= DATE '2024-08-20') l
LEFT JOIN known k ON k.platform = p.platform AND k.spend_date = l.spend_date
LEFT JOIN factors f ON f.platform = p.platform AND f.age = l.age
