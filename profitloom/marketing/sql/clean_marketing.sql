-- The spend submissions summed to one row per month and channel.
SELECT trim(spend_month, $WHITE_SPACE) AS spend_month, trim(channel, $WHITE_SPACE) AS channel,
       coalesce(sum(if(isfinite(ad_spend), ad_spend, NULL)), 0) AS spend
FROM marketing_spend
WHERE spend_month IS NOT NULL AND channel IS NOT NULL
GROUP BY 1, 2
