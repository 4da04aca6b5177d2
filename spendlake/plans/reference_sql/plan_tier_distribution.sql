-- plan_tier_distribution: reference result over the feed tables, for comparison in tests.
WITH raw_customers AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, referral_source,
           CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS _loaded_at
    FROM customers_raw
)
SELECT _loaded_at AS loaded_at, plan_tier, count(*) AS n FROM raw_customers
WHERE _loaded_at IS NOT NULL AND plan_tier IS NOT NULL GROUP BY ALL
