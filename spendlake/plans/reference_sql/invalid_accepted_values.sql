-- invalid_accepted_values: reference result over the feed tables, for comparison in tests.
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
), raw_customers AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, referral_source,
           CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS _loaded_at
    FROM customers_raw
),
stg_customers AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, _loaded_at, referral_source
    FROM raw_customers WHERE _loaded_at IS NOT NULL
    QUALIFY customer_id IS NULL OR _loaded_at = max(_loaded_at) OVER (PARTITION BY customer_id)
)
SELECT 'stg_spend' AS table_name, 'platform' AS column_name, platform AS value, count(*) AS n FROM stg_spend
WHERE platform IS NOT NULL AND platform NOT IN ('meta', 'google') GROUP BY ALL
UNION ALL
SELECT 'stg_customers', 'plan_tier', plan_tier, count(*) FROM stg_customers
WHERE plan_tier IS NOT NULL AND plan_tier NOT IN ('free', 'starter', 'growth', 'enterprise') GROUP BY ALL
