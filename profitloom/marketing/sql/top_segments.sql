-- The three channels and the three regions with the most customer profiles.
WITH sizes AS (
    SELECT 'channel' AS dimension, utm_medium AS segment, count(*) AS profile_count
    FROM $flat_profiles GROUP BY utm_medium
    UNION ALL
    SELECT 'region', macro_region, count(*) FROM $flat_profiles GROUP BY macro_region)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY profile_count DESC, segment)::INT
           AS segment_rank,
       segment, profile_count
FROM sizes
WHERE segment IS NOT NULL
QUALIFY segment_rank <= 3
