-- freshness_refresh_decision: reference result over the feed tables, for comparison in tests.
WITH raw_customers AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, referral_source,
           CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS _loaded_at
    FROM customers_raw
),
sources AS (
    SELECT 'meta_ads_spend' AS source, (SELECT max(extracted_at) FROM meta_ads_raw) AS max_loaded_at, 25 AS warn_h, 49 AS error_h
    UNION ALL SELECT 'google_ads_spend', (SELECT max(extracted_at) FROM google_ads_raw), 25, 49
    UNION ALL SELECT 'customers', (SELECT max(_loaded_at) FROM raw_customers), 49, 73
),
fresh AS (
    SELECT source, max_loaded_at, CAST(trunc((epoch_us(TIMESTAMP '2025-01-01 06:00:00') - epoch_us(max_loaded_at)) / 1000000.0) AS BIGINT) AS age_s, warn_h, error_h FROM sources
),
graded AS (
    SELECT source, max_loaded_at, age_s,
           CASE WHEN max_loaded_at IS NULL OR age_s > error_h * 3600 THEN 'error' WHEN age_s > warn_h * 3600 THEN 'warn' ELSE 'pass' END AS status
    FROM fresh
)
SELECT count(*) FILTER (WHERE status = 'error') > 0 AS needs_refresh, count(*) FILTER (WHERE status = 'error') AS stale_sources FROM graded
