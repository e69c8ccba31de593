-- Each channel's share of all marketing spend.
WITH channels AS (
    SELECT channel, coalesce(sum(if(isfinite(ad_spend), ad_spend, NULL)), 0) AS total_ad_spend
    FROM marketing_spend
    WHERE channel IS NOT NULL
    GROUP BY channel)
SELECT *, 100 * total_ad_spend / nullif(sum(total_ad_spend) OVER (), 0) AS spend_pct FROM channels
