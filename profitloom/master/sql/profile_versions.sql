-- Every version of every profile, flat. The original has no file name.
WITH versions AS (
    SELECT profile_key, NULL AS file_name, NULL AS exported_at,
           CASE WHEN json_valid(profile_json) THEN profile_json END::JSON AS doc
    FROM customer_profiles
    UNION ALL
    SELECT entry.key, file_name, exported_at, entry.value
    FROM (SELECT *, CASE WHEN json_valid(file_text) THEN file_text END::JSON AS content
          FROM profile_exports) AS files,
         json_each(content) AS entry
    WHERE json_type(content) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY file_name, entry.key ORDER BY entry.id DESC) = 1)
SELECT profile_key, file_name, exported_at,
       replace(profile_key, 'usr_profile_', '') AS exact_id,
       coalesce(nullif(regexp_extract(profile_key, 'CUST-[0-9]+'), ''),
                nullif(trim(profile_key, $WHITE_SPACE), '')) AS buyer_id,
       doc ->> '/sys_meta/last_login_ip' AS last_login_ip,
       doc ->> '/account_details/geo_segmentation/macro_region' AS macro_region,
       doc ->> '/account_details/geo_segmentation/micro_zone' AS micro_zone,
       doc ->> '/account_details/preferences/primary_goal' AS primary_goal,
       doc -> '/account_details/preferences/secondary_goals' AS secondary_goals,
       doc ->> '/acquisition_telemetry/source/utm_medium' AS utm_medium,
       doc ->> '/acquisition_telemetry/source/click_id' AS click_id,
       doc ->> '/acquisition_telemetry/hardware/primary_device' AS device,
       doc ->> '/financial_metrics_v2/status/tier' AS tier,
       doc ->> '/financial_metrics_v2/last_model_update' AS last_model_update,
       try_cast(regexp_extract(
           trim(doc ->> '/financial_metrics_v2/status/reward_points', $WHITE_SPACE),
           $WHOLE_NUMBER) AS BIGINT) AS reward_points,
       try_cast(regexp_extract(
           trim(doc ->> '/financial_metrics_v2/projected_ltv_at_signup_usd', $WHITE_SPACE),
           $NUMBER) AS DOUBLE) AS projected_ltv,
       try_cast(regexp_extract(
           trim(doc ->> '/financial_metrics_v2/risk_factors/return_rate_pct', $WHITE_SPACE),
           $NUMBER) AS DOUBLE) AS return_rate_pct,
       coalesce((doc -> '/financial_metrics_v2/risk_factors/fraud_lock')::VARCHAR, 'false')
           AS fraud_lock
FROM versions
