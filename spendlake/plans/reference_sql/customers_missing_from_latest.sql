-- customers_missing_from_latest: reference result over the feed tables, for comparison in tests.
WITH raw_customers AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, referral_source,
           CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS _loaded_at
    FROM customers_raw
)
SELECT customer_id, max(_loaded_at) AS last_loaded_at FROM raw_customers
WHERE customer_id IS NOT NULL AND _loaded_at IS NOT NULL GROUP BY customer_id
HAVING max(_loaded_at) < (SELECT max(_loaded_at) FROM raw_customers)
