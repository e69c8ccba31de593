-- The channels with the highest and the lowest lifetime value for their acquisition cost.
SELECT extreme, c.channel, c.total_ad_spend, c.cac, c.ltv_to_cac
FROM (SELECT unnest(['best', 'worst']) AS extreme, unnest([best, worst]) AS c
      FROM $extreme_channels)
WHERE c IS NOT NULL
