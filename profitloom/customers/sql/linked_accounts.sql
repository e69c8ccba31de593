-- Profiles grouped by shared addresses and ad clicks, to expose duplicates and fraud rings.
WITH RECURSIVE traces AS (
    SELECT profile_key, 'address' AS kind, last_login_ip AS trace FROM $flat_profiles
    UNION ALL
    SELECT profile_key, 'click', click_id FROM $flat_profiles),
spokes AS (
    SELECT profile_key, min(profile_key) OVER (PARTITION BY kind, trace) AS hub
    FROM traces
    WHERE trim(trace, $WHITE_SPACE) <> ''),
links AS (SELECT profile_key, hub AS other FROM spokes UNION SELECT hub, profile_key FROM spokes),
reach(profile_key, origin) AS (
    SELECT profile_key, profile_key FROM customer_profiles
    UNION
    SELECT other, origin FROM reach JOIN links USING (profile_key) WHERE origin < other),
grouped AS (SELECT profile_key, min(origin) AS group_key FROM reach GROUP BY profile_key)
SELECT profile_key, group_key, count(*) OVER (PARTITION BY group_key) AS group_size,
       count(*) FILTER (fraud_lock = 'true') OVER (PARTITION BY group_key) AS locked_in_group
FROM grouped JOIN $flat_profiles USING (profile_key)
