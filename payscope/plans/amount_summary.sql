WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d)
SELECT count(transaction_amount) AS count, avg(transaction_amount) AS mean, stddev_samp(transaction_amount) AS std,
       min(transaction_amount) AS min, quantile_cont(transaction_amount, 0.25) AS q25,
       quantile_cont(transaction_amount, 0.5) AS median, quantile_cont(transaction_amount, 0.75) AS q75,
       max(transaction_amount) AS max
FROM tx
