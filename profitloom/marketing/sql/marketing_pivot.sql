-- Monthly spend in total, and with a column for each of assumptions.channels.
WITH entries AS (
    SELECT left(spend_month, 7) AS spend_month, trim(channel, $WHITE_SPACE) AS label,
           if(isfinite(ad_spend), ad_spend, NULL) AS amount
    FROM marketing_spend
    WHERE spend_month IS NOT NULL)
SELECT spend_month, coalesce(sum(amount), 0) AS marketing_spend,
       coalesce(sum(amount) FILTER (label = 'Affiliate'), 0) AS marketing_affiliate,
       coalesce(sum(amount) FILTER (label = 'Email'), 0) AS marketing_email,
       coalesce(sum(amount) FILTER (label = 'Paid Video'), 0) AS marketing_paid_video,
       coalesce(sum(amount) FILTER (label = 'Podcast'), 0) AS marketing_podcast,
       coalesce(sum(amount) FILTER (label = 'Referral'), 0) AS marketing_referral
FROM entries
GROUP BY spend_month
