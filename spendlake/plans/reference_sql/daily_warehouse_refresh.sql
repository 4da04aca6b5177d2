-- daily_warehouse_refresh: reference run report over the feed tables, for comparison in tests.
WITH deliveries AS (
    SELECT 'meta' AS platform, campaign_id, "date" AS spend_date, campaign_name,
           CAST(impressions AS INTEGER) AS impressions, CAST(clicks AS INTEGER) AS clicks,
           CAST(CAST(spend_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS spend_usd, extracted_at
    FROM meta_ads_raw
    UNION ALL
    SELECT 'google', ad_group_id, report_date, ad_group_name, CAST(imps AS INTEGER), CAST(clks AS INTEGER),
           CAST(CAST(cost_usd AS VARCHAR) AS DECIMAL(12,2)), extracted_at
    FROM google_ads_raw
),
stg_spend AS (
    SELECT campaign_id, campaign_name, spend_date, impressions, clicks, spend_usd, platform,
           TIMESTAMP '2025-01-01 06:00:00' AS _bronze_loaded_at
    FROM deliveries
),
fct AS (
    SELECT md5(concat_ws('-', coalesce(CAST(platform AS VARCHAR), '__null__'), coalesce(CAST(campaign_id AS VARCHAR), '__null__'), coalesce(CAST(spend_date AS VARCHAR), '__null__'))) AS spend_key, md5(concat_ws('-', coalesce(CAST(platform AS VARCHAR), '__null__'), coalesce(CAST(campaign_id AS VARCHAR), '__null__'))) AS campaign_key,
           spend_date AS date_key, platform, impressions, clicks, spend_usd,
           CASE WHEN clicks > 0 THEN CAST(CAST(sign(spend_usd) * ((2 * abs(CAST(spend_usd * 100 AS HUGEINT)) * 100 + clicks) // (2 * CAST(clicks AS HUGEINT))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) ELSE CAST(0 AS DECIMAL(10,4)) END AS cpc_usd, CASE WHEN impressions > 0 THEN CAST(CAST(sign(clicks) * ((2 * abs(CAST(clicks AS HUGEINT)) * 1000000 + impressions) // (2 * CAST(impressions AS HUGEINT))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(10,6)) ELSE CAST(0 AS DECIMAL(10,6)) END AS ctr
    FROM stg_spend
),
dim_campaign AS (
    SELECT md5(concat_ws('-', coalesce(CAST(platform AS VARCHAR), '__null__'), coalesce(CAST(campaign_id AS VARCHAR), '__null__'))) AS campaign_key, campaign_id, campaign_name, platform,
           min(spend_date) AS first_seen_date, max(spend_date) AS last_seen_date
    FROM stg_spend GROUP BY platform, campaign_id, campaign_name
),
dim_date AS (
    SELECT CAST(d AS DATE) AS date_key, CAST(d AS DATE) AS date_day
    FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
),
mart AS (
    SELECT dd.date_day, CAST(year(dd.date_day) AS INTEGER) AS year, CAST(quarter(dd.date_day) AS INTEGER) AS quarter, CAST(month(dd.date_day) AS INTEGER) AS month, CAST(weekofyear(dd.date_day) AS INTEGER) AS iso_week, dayofweek(dd.date_day) IN (0, 6) AS is_weekend, dc.platform, cm.channel_name, cm.channel_group,
           count(DISTINCT f.campaign_key) AS active_campaigns,
           CAST(sum(f.impressions) AS BIGINT) AS total_impressions,
           CAST(sum(f.clicks) AS BIGINT) AS total_clicks,
           CAST(sum(f.spend_usd) AS DECIMAL(14,2)) AS total_spend_usd
    FROM fct f
    JOIN dim_campaign dc ON f.campaign_key = dc.campaign_key
    JOIN dim_date dd ON f.date_key = dd.date_key
    LEFT JOIN channel_mapping cm ON dc.platform = cm.platform
    GROUP BY ALL
), raw_customers AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, referral_source,
           CAST(regexp_replace(_loaded_at, 'Z$', '') AS TIMESTAMP) AS _loaded_at
    FROM customers_raw
),
stg_customers AS (
    SELECT customer_id, email, full_name, plan_tier, signup_date, _loaded_at, referral_source
    FROM raw_customers WHERE _loaded_at IS NOT NULL
    QUALIFY customer_id IS NULL OR _loaded_at = max(_loaded_at) OVER (PARTITION BY customer_id)
),
checks AS (
    SELECT 'raw.meta_ads_spend' AS table_name, 'campaign_id' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "campaign_id" IS NULL) AS failures FROM meta_ads_raw
    UNION ALL SELECT 'raw.meta_ads_spend' AS table_name, 'date' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "date" IS NULL) AS failures FROM meta_ads_raw
    UNION ALL SELECT 'raw.meta_ads_spend' AS table_name, 'spend_cents' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "spend_cents" IS NULL) AS failures FROM meta_ads_raw
    UNION ALL SELECT 'raw.google_ads_spend' AS table_name, 'ad_group_id' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "ad_group_id" IS NULL) AS failures FROM google_ads_raw
    UNION ALL SELECT 'raw.google_ads_spend' AS table_name, 'report_date' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "report_date" IS NULL) AS failures FROM google_ads_raw
    UNION ALL SELECT 'raw.customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "customer_id" IS NULL) AS failures FROM customers_raw
    UNION ALL SELECT 'stg_spend' AS table_name, 'campaign_id' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "campaign_id" IS NULL) AS failures FROM stg_spend
    UNION ALL SELECT 'stg_spend' AS table_name, 'spend_date' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "spend_date" IS NULL) AS failures FROM stg_spend
    UNION ALL SELECT 'stg_spend' AS table_name, 'platform' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "platform" IS NULL) AS failures FROM stg_spend
    UNION ALL SELECT 'stg_spend' AS table_name, 'spend_usd' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "spend_usd" IS NULL) AS failures FROM stg_spend
    UNION ALL SELECT 'stg_spend' AS table_name, 'impressions' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "impressions" IS NULL) AS failures FROM stg_spend
    UNION ALL SELECT 'stg_spend' AS table_name, 'clicks' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "clicks" IS NULL) AS failures FROM stg_spend
    UNION ALL SELECT 'stg_customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "customer_id" IS NULL) AS failures FROM stg_customers
    UNION ALL SELECT 'stg_customers' AS table_name, 'email' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "email" IS NULL) AS failures FROM stg_customers
    UNION ALL SELECT 'stg_customers' AS table_name, 'plan_tier' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "plan_tier" IS NULL) AS failures FROM stg_customers
    UNION ALL SELECT 'dim_campaign' AS table_name, 'campaign_key' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "campaign_key" IS NULL) AS failures FROM dim_campaign
    UNION ALL SELECT 'dim_campaign' AS table_name, 'campaign_id' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "campaign_id" IS NULL) AS failures FROM dim_campaign
    UNION ALL SELECT 'dim_campaign' AS table_name, 'platform' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "platform" IS NULL) AS failures FROM dim_campaign
    UNION ALL SELECT 'dim_date' AS table_name, 'date_key' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "date_key" IS NULL) AS failures FROM dim_date
    UNION ALL SELECT 'fct_daily_spend' AS table_name, 'spend_key' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "spend_key" IS NULL) AS failures FROM fct
    UNION ALL SELECT 'fct_daily_spend' AS table_name, 'campaign_key' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "campaign_key" IS NULL) AS failures FROM fct
    UNION ALL SELECT 'fct_daily_spend' AS table_name, 'date_key' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "date_key" IS NULL) AS failures FROM fct
    UNION ALL SELECT 'fct_daily_spend' AS table_name, 'spend_usd' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "spend_usd" IS NULL) AS failures FROM fct
    UNION ALL SELECT 'agg_channel_performance' AS table_name, 'date_day' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "date_day" IS NULL) AS failures FROM mart
    UNION ALL SELECT 'agg_channel_performance' AS table_name, 'platform' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "platform" IS NULL) AS failures FROM mart
    UNION ALL SELECT 'agg_channel_performance' AS table_name, 'total_spend_usd' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE "total_spend_usd" IS NULL) AS failures FROM mart
    UNION ALL SELECT 'stg_customers', 'customer_id', 'unique', (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
    UNION ALL SELECT 'dim_campaign', 'campaign_key', 'unique', (SELECT count(*) FROM (SELECT campaign_key FROM dim_campaign WHERE campaign_key IS NOT NULL GROUP BY campaign_key HAVING count(*) > 1))
    UNION ALL SELECT 'dim_date', 'date_key', 'unique', (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1))
    UNION ALL SELECT 'fct_daily_spend', 'spend_key', 'unique', (SELECT count(*) FROM (SELECT spend_key FROM fct WHERE spend_key IS NOT NULL GROUP BY spend_key HAVING count(*) > 1))
    UNION ALL SELECT 'stg_spend', 'platform', 'accepted_values', (SELECT count(DISTINCT platform) FROM stg_spend WHERE platform NOT IN ('meta', 'google'))
    UNION ALL SELECT 'stg_customers', 'plan_tier', 'accepted_values', (SELECT count(DISTINCT plan_tier) FROM stg_customers WHERE plan_tier NOT IN ('free', 'starter', 'growth', 'enterprise'))
    UNION ALL SELECT 'fct_daily_spend', 'campaign_key', 'relationships', (SELECT count(*) FROM fct WHERE campaign_key IS NOT NULL AND campaign_key NOT IN (SELECT campaign_key FROM dim_campaign))
    UNION ALL SELECT 'fct_daily_spend', 'date_key', 'relationships', (SELECT count(*) FROM fct WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date))
    UNION ALL SELECT 'fct_daily_spend', 'spend_usd', 'expression', (SELECT count(*) FROM fct WHERE spend_usd < 0)
    UNION ALL SELECT 'fct_daily_spend', 'spend_usd', 'non_negative_spend', (SELECT count(*) FROM fct WHERE spend_usd < 0)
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
relations AS (
    SELECT * FROM (VALUES
        ('raw.meta_ads_spend', (SELECT count(*) FROM meta_ads_raw)),
        ('raw.google_ads_spend', (SELECT count(*) FROM google_ads_raw)),
        ('raw.customers', (SELECT count(*) FROM customers_raw)),
        ('channel_mapping', (SELECT count(*) FROM channel_mapping)),
        ('br_meta__spend', (SELECT count(*) FROM meta_ads_raw)),
        ('br_google__spend', (SELECT count(*) FROM google_ads_raw)),
        ('br_app__customers', (SELECT count(*) FROM customers_raw)),
        ('stg_spend', (SELECT count(*) FROM stg_spend)),
        ('stg_customers', (SELECT count(*) FROM stg_customers)),
        ('snap_customers', (SELECT count(*) FROM snap)),
        ('dim_date', (SELECT count(*) FROM dim_date)),
        ('dim_campaign', (SELECT count(*) FROM dim_campaign)),
        ('fct_daily_spend', (SELECT count(*) FROM fct)),
        ('agg_channel_performance', (SELECT count(*) FROM mart))
    ) v(relation, n)
),
upstream AS (
    SELECT * FROM (VALUES
        ('br_meta__spend', 'raw.meta_ads_spend'),
        ('br_google__spend', 'raw.google_ads_spend'),
        ('br_app__customers', 'raw.customers'),
        ('stg_spend', 'br_meta__spend'),
        ('stg_spend', 'br_google__spend'),
        ('stg_spend', 'raw.meta_ads_spend'),
        ('stg_spend', 'raw.google_ads_spend'),
        ('stg_customers', 'br_app__customers'),
        ('stg_customers', 'raw.customers'),
        ('snap_customers', 'raw.customers'),
        ('dim_campaign', 'stg_spend'),
        ('dim_campaign', 'br_meta__spend'),
        ('dim_campaign', 'br_google__spend'),
        ('dim_campaign', 'raw.meta_ads_spend'),
        ('dim_campaign', 'raw.google_ads_spend'),
        ('fct_daily_spend', 'stg_spend'),
        ('fct_daily_spend', 'br_meta__spend'),
        ('fct_daily_spend', 'br_google__spend'),
        ('fct_daily_spend', 'raw.meta_ads_spend'),
        ('fct_daily_spend', 'raw.google_ads_spend'),
        ('agg_channel_performance', 'fct_daily_spend'),
        ('agg_channel_performance', 'dim_campaign'),
        ('agg_channel_performance', 'dim_date'),
        ('agg_channel_performance', 'channel_mapping'),
        ('agg_channel_performance', 'stg_spend'),
        ('agg_channel_performance', 'br_meta__spend'),
        ('agg_channel_performance', 'br_google__spend'),
        ('agg_channel_performance', 'raw.meta_ads_spend'),
        ('agg_channel_performance', 'raw.google_ads_spend')
    ) v(relation, reads)
),
failed AS (
    SELECT table_name AS relation, sum(failures) AS failures FROM checks GROUP BY table_name
),
graded AS (
    SELECT r.relation, r.n, coalesce(f.failures, 0) AS failures,
           EXISTS (SELECT 1 FROM upstream u JOIN failed uf ON uf.relation = u.reads WHERE u.relation = r.relation AND uf.failures > 0) AS blocked
    FROM relations r LEFT JOIN failed f ON f.relation = r.relation
)
SELECT relation,
       CASE WHEN blocked THEN NULL ELSE CAST(n AS BIGINT) END AS rows,
       CASE WHEN blocked THEN NULL ELSE CAST(failures AS BIGINT) END AS failures,
       CASE WHEN blocked THEN 'skipped' WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status
FROM graded
