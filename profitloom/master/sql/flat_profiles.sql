-- The customer profiles as they were before any export, flat.
SELECT * EXCLUDE (file_name, exported_at) FROM $profile_versions WHERE file_name IS NULL
