-- duplicate_customer_keys: reference result over the feed tables, for comparison in tests.
WITH raw_customers AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, referral_source,
           CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS _loaded_at
    FROM customers_raw
),
groups AS (SELECT customer_id, email, full_name, plan_tier, signup_date, _loaded_at, referral_source, count(*) AS copies
           FROM customers_raw WHERE customer_id IS NOT NULL AND _loaded_at IS NOT NULL GROUP BY ALL)
SELECT CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS loaded_at, customer_id, sum(copies) AS n_rows, count(*) AS n_distinct_rows
FROM groups GROUP BY ALL HAVING sum(copies) > 1
