-- customer_tier_funnel: reference result over the feed tables, for comparison in tests.
WITH raw_customers AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, referral_source,
           CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS _loaded_at
    FROM customers_raw
),
extract_rows AS (
    SELECT DISTINCT * FROM raw_customers WHERE customer_id IS NOT NULL AND _loaded_at IS NOT NULL
),
applied AS (
    SELECT * FROM extract_rows QUALIFY count(*) OVER (PARTITION BY customer_id, _loaded_at) = 1
),
sequenced AS (
    SELECT *, row_number() OVER w AS seq, lag(plan_tier) OVER w AS prev_tier, lag(email) OVER w AS prev_email
    FROM applied WINDOW w AS (PARTITION BY customer_id ORDER BY _loaded_at)
),
snap AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, referral_source, _loaded_at,
           md5(concat_ws('-', coalesce(CAST(customer_id AS VARCHAR), '__null__'), coalesce(CAST(_loaded_at AS VARCHAR), '__null__'))) AS scd_id, _loaded_at AS updated_at, _loaded_at AS valid_from,
           lead(_loaded_at) OVER (PARTITION BY customer_id ORDER BY _loaded_at) AS valid_to
    FROM sequenced
    WHERE seq = 1 OR plan_tier IS DISTINCT FROM prev_tier OR email IS DISTINCT FROM prev_email
),
ex AS (SELECT DISTINCT _loaded_at AS t FROM raw_customers WHERE _loaded_at IS NOT NULL),
numbered AS (SELECT t, row_number() OVER (ORDER BY t) AS idx FROM ex),
state AS (
    SELECT n.t, n.idx, s.customer_id, s.plan_tier
    FROM numbered n JOIN snap s ON s.valid_from <= n.t AND (s.valid_to IS NULL OR s.valid_to > n.t)
),
ranked AS (
    SELECT c.t, c.plan_tier,
           CASE c.plan_tier WHEN 'free' THEN 1 WHEN 'starter' THEN 2 WHEN 'growth' THEN 3 WHEN 'enterprise' THEN 4 END AS now_rank,
           CASE p.plan_tier WHEN 'free' THEN 1 WHEN 'starter' THEN 2 WHEN 'growth' THEN 3 WHEN 'enterprise' THEN 4 END AS before_rank
    FROM state c LEFT JOIN state p ON p.customer_id = c.customer_id AND p.idx = c.idx - 1
)
SELECT t AS loaded_at, plan_tier, count(*) AS customers,
       count(*) FILTER (WHERE now_rank > before_rank) AS upgrades,
       count(*) FILTER (WHERE now_rank < before_rank) AS downgrades
FROM ranked GROUP BY t, plan_tier
