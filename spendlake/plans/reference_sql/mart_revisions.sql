-- mart_revisions: reference result over the feed tables, for comparison in tests.
WITH runs AS (
    SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS before
    FROM (VALUES (TIMESTAMP '2024-07-01 07:00:00'), (TIMESTAMP '2024-07-02 07:00:00'), (TIMESTAMP '2024-07-03 07:00:00'),
                 (TIMESTAMP '2024-07-08 07:00:00'), (TIMESTAMP '2025-06-30 07:00:00')) t(run_at)
),
deliveries AS (
    SELECT 'meta' AS platform, campaign_id, "date" AS spend_date, campaign_name, impressions, clicks,
           CAST(CAST(spend_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS spend_usd, extracted_at
    FROM meta_ads_raw
    UNION
    SELECT 'google', ad_group_id, report_date, ad_group_name, imps, clks, CAST(CAST(cost_usd AS VARCHAR) AS DECIMAL(12,2)), extracted_at
    FROM google_ads_raw
),
marts AS (
    SELECT run_at, spend_date AS date_day, platform, count(*) AS campaigns, CAST(sum(impressions) AS BIGINT) AS impressions,
           CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend_usd) AS DECIMAL(14,2)) AS spend
    FROM (
        SELECT * FROM deliveries JOIN runs ON extracted_at <= run_at
        WHERE campaign_id IS NOT NULL AND spend_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
        QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY run_at, platform, campaign_id, spend_date)
            AND count(*) OVER (PARTITION BY run_at, platform, campaign_id, spend_date, extracted_at) = 1
    )
    GROUP BY ALL
),
old AS (SELECT runs.run_at, m.* EXCLUDE (run_at) FROM runs JOIN marts m ON m.run_at = runs.before)
SELECT run_at, date_day, platform, CASE WHEN old.campaigns IS NULL THEN 'new' WHEN new.campaigns IS NULL THEN 'gone' ELSE 'changed' END AS change,
       old.campaigns AS old_active_campaigns, new.campaigns AS new_active_campaigns, old.impressions AS old_impressions, new.impressions AS new_impressions,
       old.clicks AS old_clicks, new.clicks AS new_clicks, old.spend AS old_spend_usd, new.spend AS new_spend_usd
FROM old FULL JOIN marts new USING (run_at, date_day, platform)
WHERE (old.campaigns, old.impressions, old.clicks, old.spend) IS DISTINCT FROM (new.campaigns, new.impressions, new.clicks, new.spend)
