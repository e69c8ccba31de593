-- One flat row per export file and profile key.
SELECT file_name, profile_key, exact_id AS customer_id, macro_region, utm_medium, tier,
       return_rate_pct
FROM $profile_versions
WHERE file_name IS NOT NULL
