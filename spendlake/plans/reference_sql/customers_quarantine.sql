-- customers_quarantine: reference result over the feed tables, for comparison in tests.
WITH raw_customers AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, referral_source,
           CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS _loaded_at
    FROM customers_raw
),
r AS (SELECT customer_id, email, plan_tier, customers_raw._loaded_at AS raw_loaded_at,
             CAST(regexp_replace(customers_raw._loaded_at, 'Z$', '') AS TIMESTAMP) AS t FROM customers_raw),
flag AS (
    SELECT *, customer_id IS NOT NULL AND t IS NOT NULL AND count(*) OVER (PARTITION BY customer_id, t) > 1 AS dup FROM r
)
SELECT customer_id, raw_loaded_at AS _loaded_at, email, plan_tier, reasons FROM (
    SELECT *, list_sort(list_filter([
        CASE WHEN dup THEN 'duplicate_key' END,
        CASE WHEN plan_tier IS NOT NULL AND plan_tier NOT IN ('free', 'starter', 'growth', 'enterprise') THEN 'invalid_plan_tier' END,
        CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
        CASE WHEN email IS NULL THEN 'null_email' END,
        CASE WHEN raw_loaded_at IS NULL THEN 'null_loaded_at' END,
        CASE WHEN plan_tier IS NULL THEN 'null_plan_tier' END], lambda x: x IS NOT NULL)) AS reasons
    FROM flag
) WHERE len(reasons) > 0
