-- cross_platform_id_collisions: reference result over the feed tables, for comparison in tests.
WITH m AS (SELECT campaign_id, count(*) AS meta_rows FROM meta_ads_raw WHERE campaign_id IS NOT NULL GROUP BY 1),
g AS (SELECT ad_group_id AS campaign_id, count(*) AS google_rows FROM google_ads_raw WHERE ad_group_id IS NOT NULL GROUP BY 1)
SELECT campaign_id, md5(concat_ws('-', coalesce(CAST('meta' AS VARCHAR), '__null__'), coalesce(CAST(campaign_id AS VARCHAR), '__null__'))) AS meta_campaign_key, md5(concat_ws('-', coalesce(CAST('google' AS VARCHAR), '__null__'), coalesce(CAST(campaign_id AS VARCHAR), '__null__'))) AS google_campaign_key, meta_rows, google_rows
FROM m JOIN g USING (campaign_id)
