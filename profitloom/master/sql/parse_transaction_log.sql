-- The source, payment method, promotion, authorization and note in each row's log text.
WITH pieces AS (
    SELECT row_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT row_id, string_split(transaction_log, '|') AS parts FROM order_ledger)),
pairs AS (
    SELECT row_id, place,
           translate(trim(left(piece, strpos(piece, '=') - 1), $WHITE_SPACE),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k,
           trim(substr(piece, strpos(piece, '=') + 1), $WHITE_SPACE) AS v
    FROM pieces
    WHERE contains(piece, '=') AND k <> '' AND v <> '')
SELECT row_id,
       max_by(v, place) FILTER (k = 'src') AS order_source,
       max_by(v, place) FILTER (k = 'pay') AS payment_method,
       max_by(v, place) FILTER (k = 'promo') AS promo_code,
       max_by(v, place) FILTER (k = 'auth') AS auth_code,
       max_by(v, place) FILTER (k = 'note') AS note,
       count(DISTINCT k)::INT AS key_count
FROM order_ledger LEFT JOIN pairs USING (row_id)
GROUP BY row_id
