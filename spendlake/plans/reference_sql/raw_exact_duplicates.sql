-- raw_exact_duplicates: reference result over the feed tables, for comparison in tests.
SELECT 'meta' AS platform, campaign_id, "date" AS spend_date, extracted_at, count(*) AS copies
FROM meta_ads_raw GROUP BY "date", campaign_id, campaign_name, impressions, clicks, spend_cents, account_id, extracted_at HAVING count(*) > 1
UNION ALL
SELECT 'google', ad_group_id, report_date, extracted_at, count(*) FROM google_ads_raw
GROUP BY report_date, ad_group_id, ad_group_name, imps, clks, cost_usd, extracted_at HAVING count(*) > 1
