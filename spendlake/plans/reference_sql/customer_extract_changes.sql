-- customer_extract_changes: reference result over the feed tables, for comparison in tests.
WITH raw_customers AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, referral_source,
           CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS _loaded_at
    FROM customers_raw
),
t AS (SELECT * FROM raw_customers WHERE _loaded_at IS NOT NULL),
ex AS (SELECT _loaded_at AS loaded_at, count(*) AS rows, row_number() OVER (ORDER BY _loaded_at) AS idx FROM t GROUP BY _loaded_at),
sig AS (
    SELECT ex.idx, customer_id,
           list_sort(list(DISTINCT coalesce(plan_tier, chr(0)) || chr(1) || coalesce(email, chr(0)))) AS pairs
    FROM t JOIN ex ON t._loaded_at = ex.loaded_at WHERE customer_id IS NOT NULL GROUP BY ALL
),
firsts AS (SELECT customer_id, min(idx) AS idx FROM sig GROUP BY customer_id)
SELECT ex.loaded_at, ex.rows,
       (SELECT count(*) FROM sig s WHERE s.idx = ex.idx) AS distinct_keys,
       (SELECT count(*) FROM firsts f WHERE f.idx = ex.idx) AS new_keys,
       (SELECT count(*) FROM sig p WHERE p.idx = ex.idx - 1 AND NOT EXISTS (SELECT 1 FROM sig c WHERE c.idx = ex.idx AND c.customer_id = p.customer_id)) AS dropped_keys,
       (SELECT count(*) FROM sig c JOIN sig p ON p.customer_id = c.customer_id AND p.idx = c.idx - 1 WHERE c.idx = ex.idx AND c.pairs <> p.pairs) AS changed_keys
FROM ex
