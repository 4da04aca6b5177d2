-- raw_customers_load: reference result over the feed tables, for comparison in tests.
SELECT customer_id, email, full_name, plan_tier, signup_date, referral_source,
       CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS _loaded_at
FROM customers_raw
