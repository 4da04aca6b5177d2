-- customer_stay_by_source: reference result over the feed tables, for comparison in tests.
WITH raw_customers AS (
    SELECT DISTINCT customer_id, referral_source, plan_tier, CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS loaded_at
    FROM customers_raw WHERE _loaded_at IS NOT NULL
),
spans AS (
    SELECT loaded_at, lead(loaded_at) OVER (ORDER BY loaded_at) AS until FROM (SELECT DISTINCT loaded_at FROM raw_customers)
),
observed AS (
    SELECT r.*, epoch(until - loaded_at) / 86400.0 AS days,
           NOT EXISTS (FROM raw_customers later WHERE later.customer_id = r.customer_id AND later.loaded_at > r.loaded_at) AS has_left
    FROM raw_customers r JOIN spans USING (loaded_at)
    WHERE customer_id IS NOT NULL AND until IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id, loaded_at) = 1
)
SELECT referral_source, plan_tier, count(DISTINCT customer_id) AS customers, CAST(sum(days) AS DOUBLE) AS customer_days,
       count(*) FILTER (has_left) AS left_customers,
       CASE WHEN count(*) FILTER (has_left) > 0 THEN CAST(sum(days) AS DOUBLE) / count(*) FILTER (has_left) END AS expected_stay_days
FROM observed GROUP BY referral_source, plan_tier
