-- feed_load_profile: reference result over the feed tables, for comparison in tests.
SELECT 'meta' AS feed, count(*) AS num_rows, count(DISTINCT campaign_id) AS num_keys FROM meta_ads_raw
UNION ALL SELECT 'google', count(*), count(DISTINCT ad_group_id) FROM google_ads_raw
