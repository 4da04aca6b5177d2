-- null_key_spend_rows: reference result over the feed tables, for comparison in tests.
SELECT 'meta' AS platform, c AS failed_column, campaign_id, "date" AS spend_date, extracted_at
FROM meta_ads_raw, (VALUES ('campaign_id'), ('date'), ('spend_cents')) v(c)
WHERE (c = 'campaign_id' AND campaign_id IS NULL) OR (c = 'date' AND "date" IS NULL) OR (c = 'spend_cents' AND spend_cents IS NULL)
UNION ALL
SELECT 'google', c, ad_group_id, report_date, extracted_at
FROM google_ads_raw, (VALUES ('ad_group_id'), ('report_date')) v(c)
WHERE (c = 'ad_group_id' AND ad_group_id IS NULL) OR (c = 'report_date' AND report_date IS NULL)
