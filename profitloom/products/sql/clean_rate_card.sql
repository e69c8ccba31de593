-- The storage rate card with its categories spelled as in the catalog.
SELECT array_to_string(
           [upper(run[1]) || lower(run[2:])
            FOR run IN regexp_extract_all(trim(category, $WHITE_SPACE), '\pL+|\PL+')],
           '') AS category,
       handling_type,
       if(isfinite(monthly_storage_fee_per_unit), monthly_storage_fee_per_unit, NULL)
           AS monthly_storage_fee_per_unit
FROM rate_card
