WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
v AS (SELECT *, CASE WHEN transaction_amount > -1 THEN ln(1 + transaction_amount) END AS a,
             CAST(floor(epoch_us(transaction_created_datetime) / 1000000.0) AS DOUBLE) AS s FROM tx),
b AS (SELECT min(a) AS amin, max(a) AS amax, min(s) AS smin, max(s) AS smax FROM v)
SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
       transaction_created_datetime, transaction_updated_datetime, dpt_promotion_id,
       CASE WHEN a IS NULL THEN NULL WHEN amax = amin THEN 0.0 ELSE (a - amin) / (amax - amin) END
         AS normalized_transaction_amount,
       CASE WHEN smax = smin THEN 0.0 ELSE (s - smin) / (smax - smin) END
         AS normalized_transaction_time
FROM v, b
