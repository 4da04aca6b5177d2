-- spend_date_spine: reference result over the feed tables, for comparison in tests.
WITH d AS (SELECT "date" AS d FROM meta_ads_raw UNION ALL SELECT report_date FROM google_ads_raw)
SELECT CAST(x AS DATE) AS date_day FROM (SELECT min(d) lo, max(d) hi FROM d WHERE d IS NOT NULL) b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)
