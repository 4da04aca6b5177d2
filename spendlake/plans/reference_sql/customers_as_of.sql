-- customers_as_of: reference result over the feed tables, for comparison in tests.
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
)
SELECT customer_id, email, full_name, plan_tier, signup_date, valid_from FROM snap
WHERE valid_from <= TIMESTAMP '2024-02-05 12:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-02-05 12:00:00')
