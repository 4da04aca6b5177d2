-- signup_cohort_tiers: reference result over the feed tables, for comparison in tests.
WITH raw_customers AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, referral_source,
           CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS _loaded_at
    FROM customers_raw
),
stg_customers AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, _loaded_at, referral_source
    FROM raw_customers WHERE _loaded_at IS NOT NULL
    QUALIFY customer_id IS NULL OR _loaded_at = max(_loaded_at) OVER (PARTITION BY customer_id)
)
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, plan_tier, count(DISTINCT customer_id) AS customers
FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY ALL
