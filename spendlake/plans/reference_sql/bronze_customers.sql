-- bronze_customers: reference result over the feed tables, for comparison in tests.
WITH raw_customers AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, referral_source,
           CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS _loaded_at
    FROM customers_raw
)
SELECT customer_id, email, full_name, plan_tier, signup_date, _loaded_at, referral_source, TIMESTAMP '2025-01-01 06:00:00' AS _bronze_loaded_at FROM raw_customers
