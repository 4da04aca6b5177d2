-- channel_mapping_seed_load: reference result over the feed tables, for comparison in tests.
SELECT platform, channel_name, channel_group FROM channel_mapping
