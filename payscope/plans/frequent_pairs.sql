WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d)
SELECT buyer_id, seller_id, count(*) AS frequency, CAST(buyer_id = seller_id AS INTEGER) AS is_self_transaction
FROM tx WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL
GROUP BY buyer_id, seller_id HAVING count(*) > 100
