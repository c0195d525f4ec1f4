WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
c AS (SELECT buyer_id, dpt_promotion_id, count(*) AS c FROM tx
      WHERE dpt_promotion_id <> 'no promotion' AND buyer_id IS NOT NULL GROUP BY 1, 2)
SELECT c AS promo_transaction_count, count(*) AS pair_count, 100.0 * count(*) / (SELECT count(*) FROM c) AS pct
FROM c GROUP BY c
