-- customer_acquisition_cost: reference result over the feed tables, for comparison in tests.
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
extracts AS (
    SELECT customer_id, signup_date, referral_source, CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS loaded_at FROM customers_raw
),
known AS (SELECT CAST(max(loaded_at) AS DATE) AS until FROM extracts),
stored AS (
    SELECT * FROM extracts WHERE customer_id IS NOT NULL AND loaded_at IS NOT NULL
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY customer_id)
),
signed_up AS (
    SELECT CASE referral_source WHEN 'paid_social' THEN 'meta' WHEN 'paid_search' THEN 'google' END AS platform,
           year(signup_date) AS year, month(signup_date) AS month, count(DISTINCT customer_id) AS n
    FROM stored, known WHERE signup_date <= until GROUP BY 1, 2, 3
),
spend AS (
    SELECT platform, year(spend_date) AS year, month(spend_date) AS month, sum(spend_usd) AS total
    FROM current_spend, known WHERE spend_date <= until GROUP BY 1, 2, 3
)
SELECT platform, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, total AS total_spend_usd, coalesce(n, 0) AS new_customers,
       CAST(CASE WHEN n > 0 THEN sign(total) * ((CAST(abs(total) * 200 AS HUGEINT) + n) // (2 * n)) END AS DECIMAL(18,0)) * 0.01 AS cac_usd
FROM spend LEFT JOIN signed_up USING (platform, year, month)
