-- raw_google_load: reference result over the feed tables, for comparison in tests.
SELECT *, TIMESTAMP '2025-01-01 06:00:00' AS _loaded_at FROM google_ads_raw
