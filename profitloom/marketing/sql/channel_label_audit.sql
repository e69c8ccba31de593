-- The spellings of channels that keep spend and customers from being matched.
WITH uses AS (
    SELECT channel, 'spend' AS side, ad_spend FROM marketing_spend
    UNION ALL
    SELECT utm_medium, 'profiles', NULL FROM $flat_profiles)
SELECT channel, count(*) FILTER (side = 'spend') AS spend_rows,
       coalesce(sum(ad_spend) FILTER (isfinite(ad_spend)), 0) AS total_ad_spend,
       count(*) FILTER (side = 'profiles') AS profile_count,
       if(count(DISTINCT side) = 2, 'both', min(side) || '_only') AS found_in,
       first(channel) OVER (PARTITION BY lower(trim(channel, $WHITE_SPACE))
                            ORDER BY count(*) DESC, channel) AS usual_spelling
FROM uses
WHERE channel IS NOT NULL
GROUP BY channel
