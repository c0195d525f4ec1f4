WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d)
SELECT min(transaction_amount) AS min_amount,
       count(*) FILTER (WHERE transaction_amount = (SELECT min(transaction_amount) FROM tx)) AS rows_at_min,
       max(transaction_amount) AS max_amount,
       count(*) FILTER (WHERE transaction_amount = (SELECT max(transaction_amount) FROM tx)) AS rows_at_max
FROM tx
