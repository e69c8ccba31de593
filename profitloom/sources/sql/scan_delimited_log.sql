-- The warehouse shift log as typed records, with malformed lines marked.
WITH split AS (
    SELECT line_no, len(string_split(raw_line, '~')) AS n,
           CASE WHEN n <= 9
                THEN [trim(part, $WHITE_SPACE) FOR part IN string_split(raw_line, '~')] END AS f
    FROM ops_log
    WHERE trim(raw_line, $WHITE_SPACE) <> '')
SELECT line_no,
       CASE WHEN n = 9 THEN 'ok' WHEN n < 9 THEN 'short' ELSE 'long' END AS line_status,
       nullif(f[1], '') AS ops_month,
       nullif(f[2], '') AS supervisor,
       try_cast(regexp_extract(f[3], $WHOLE_NUMBER) AS BIGINT) AS labor_cost,
       try_cast(regexp_extract(f[4], $WHOLE_NUMBER) AS BIGINT) AS warehouse_rent,
       try_cast(regexp_extract(f[5], $WHOLE_NUMBER) AS BIGINT) AS orders_processed,
       try_cast(regexp_extract(f[6], $WHOLE_NUMBER) AS BIGINT) AS incidents,
       try_cast(regexp_extract(f[7], $NUMBER) AS DOUBLE) AS error_rate,
       try_cast(regexp_extract(f[8], $NUMBER) AS DOUBLE) AS avg_pick_time_min,
       try_cast(regexp_extract(f[9], $NUMBER) AS DOUBLE) AS avg_pack_time_min
FROM split
