-- feed_schema_check: reference result over the feed tables, for comparison in tests.
WITH expected AS (
    SELECT * FROM (VALUES
        ('meta', 'date', 'date'),
        ('meta', 'campaign_id', 'string'),
        ('meta', 'campaign_name', 'string'),
        ('meta', 'impressions', 'bigint'),
        ('meta', 'clicks', 'bigint'),
        ('meta', 'spend_cents', 'bigint'),
        ('google', 'report_date', 'date'),
        ('google', 'ad_group_id', 'string'),
        ('google', 'ad_group_name', 'string'),
        ('google', 'imps', 'bigint'),
        ('google', 'clks', 'bigint'),
        ('google', 'cost_usd', 'double'),
        ('customers', 'customer_id', 'bigint'),
        ('customers', 'email', 'string'),
        ('customers', 'full_name', 'string'),
        ('customers', 'plan_tier', 'string'),
        ('customers', 'signup_date', 'date'),
        ('customers', '_loaded_at', 'string')
    ) v(feed, column_name, type_name)
),
actual AS (
    SELECT CASE table_name WHEN 'meta_ads_raw' THEN 'meta' WHEN 'google_ads_raw' THEN 'google' ELSE 'customers' END AS feed,
           column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double'
                          WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS type_name
    FROM information_schema.columns WHERE table_name IN ('meta_ads_raw', 'google_ads_raw', 'customers_raw')
),
nulls AS (
    SELECT 'meta', 'date', count(*) FILTER (WHERE "date" IS NULL) FROM meta_ads_raw
    UNION ALL SELECT 'meta', 'campaign_id', count(*) FILTER (WHERE "campaign_id" IS NULL) FROM meta_ads_raw
    UNION ALL SELECT 'meta', 'campaign_name', count(*) FILTER (WHERE "campaign_name" IS NULL) FROM meta_ads_raw
    UNION ALL SELECT 'meta', 'impressions', count(*) FILTER (WHERE "impressions" IS NULL) FROM meta_ads_raw
    UNION ALL SELECT 'meta', 'clicks', count(*) FILTER (WHERE "clicks" IS NULL) FROM meta_ads_raw
    UNION ALL SELECT 'meta', 'spend_cents', count(*) FILTER (WHERE "spend_cents" IS NULL) FROM meta_ads_raw
    UNION ALL SELECT 'meta', 'account_id', count(*) FILTER (WHERE "account_id" IS NULL) FROM meta_ads_raw
    UNION ALL SELECT 'meta', 'extracted_at', count(*) FILTER (WHERE "extracted_at" IS NULL) FROM meta_ads_raw
    UNION ALL SELECT 'google', 'report_date', count(*) FILTER (WHERE "report_date" IS NULL) FROM google_ads_raw
    UNION ALL SELECT 'google', 'ad_group_id', count(*) FILTER (WHERE "ad_group_id" IS NULL) FROM google_ads_raw
    UNION ALL SELECT 'google', 'ad_group_name', count(*) FILTER (WHERE "ad_group_name" IS NULL) FROM google_ads_raw
    UNION ALL SELECT 'google', 'imps', count(*) FILTER (WHERE "imps" IS NULL) FROM google_ads_raw
    UNION ALL SELECT 'google', 'clks', count(*) FILTER (WHERE "clks" IS NULL) FROM google_ads_raw
    UNION ALL SELECT 'google', 'cost_usd', count(*) FILTER (WHERE "cost_usd" IS NULL) FROM google_ads_raw
    UNION ALL SELECT 'google', 'extracted_at', count(*) FILTER (WHERE "extracted_at" IS NULL) FROM google_ads_raw
    UNION ALL SELECT 'customers', 'customer_id', count(*) FILTER (WHERE "customer_id" IS NULL) FROM customers_raw
    UNION ALL SELECT 'customers', 'email', count(*) FILTER (WHERE "email" IS NULL) FROM customers_raw
    UNION ALL SELECT 'customers', 'full_name', count(*) FILTER (WHERE "full_name" IS NULL) FROM customers_raw
    UNION ALL SELECT 'customers', 'plan_tier', count(*) FILTER (WHERE "plan_tier" IS NULL) FROM customers_raw
    UNION ALL SELECT 'customers', 'signup_date', count(*) FILTER (WHERE "signup_date" IS NULL) FROM customers_raw
    UNION ALL SELECT 'customers', '_loaded_at', count(*) FILTER (WHERE "_loaded_at" IS NULL) FROM customers_raw
    UNION ALL SELECT 'customers', 'referral_source', count(*) FILTER (WHERE "referral_source" IS NULL) FROM customers_raw
)
SELECT coalesce(e.feed, a.feed) AS feed, coalesce(e.column_name, a.column_name) AS column_name,
       e.column_name IS NOT NULL AS expected, a.column_name IS NOT NULL AS present, a.type_name AS actual_type,
       CASE WHEN e.column_name IS NOT NULL AND a.column_name IS NOT NULL THEN e.type_name = a.type_name END AS type_ok,
       CAST(n.n AS BIGINT) AS null_rows
FROM expected e FULL JOIN actual a ON e.feed = a.feed AND e.column_name = a.column_name
LEFT JOIN (SELECT * FROM nulls) n(feed, column_name, n) ON n.feed = coalesce(e.feed, a.feed) AND n.column_name = coalesce(e.column_name, a.column_name)
