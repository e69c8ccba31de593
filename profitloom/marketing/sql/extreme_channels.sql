-- One row with the least and the most efficient channel, or nulls if none can be rated.
SELECT first(c ORDER BY ltv_to_cac, channel) AS worst,
       first(c ORDER BY ltv_to_cac DESC, channel) AS best
FROM $channel_cac_ltv c
WHERE cac IS NOT NULL AND ltv_to_cac IS NOT NULL
