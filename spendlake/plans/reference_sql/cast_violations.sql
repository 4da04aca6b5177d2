-- cast_violations: reference result over the feed tables, for comparison in tests.
SELECT feed, column_name, value, count(*) AS n FROM (
    SELECT 'meta' AS feed, 'impressions' AS column_name, CAST(impressions AS VARCHAR) AS value FROM meta_ads_raw WHERE impressions NOT BETWEEN -2147483648 AND 2147483647
    UNION ALL SELECT 'meta', 'clicks', CAST(clicks AS VARCHAR) FROM meta_ads_raw WHERE clicks NOT BETWEEN -2147483648 AND 2147483647
    UNION ALL SELECT 'meta', 'spend_cents', CAST(spend_cents AS VARCHAR) FROM meta_ads_raw WHERE abs(CAST(spend_cents AS HUGEINT)) >= 1000000000000
    UNION ALL SELECT 'google', 'imps', CAST(imps AS VARCHAR) FROM google_ads_raw WHERE imps NOT BETWEEN -2147483648 AND 2147483647
    UNION ALL SELECT 'google', 'clks', CAST(clks AS VARCHAR) FROM google_ads_raw WHERE clks NOT BETWEEN -2147483648 AND 2147483647
    UNION ALL SELECT 'google', 'cost_usd', CAST(cost_usd AS VARCHAR) FROM google_ads_raw WHERE abs(round(cost_usd, 2)) >= 10000000000
    UNION ALL SELECT 'customers', '_loaded_at', _loaded_at FROM customers_raw
        WHERE _loaded_at IS NOT NULL AND NOT regexp_full_match(_loaded_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
) GROUP BY ALL
