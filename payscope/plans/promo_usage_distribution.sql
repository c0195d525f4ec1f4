WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
u AS (SELECT buyer_id, count(*) AS u FROM tx WHERE dpt_promotion_id <> 'no promotion' AND buyer_id IS NOT NULL
      GROUP BY buyer_id)
SELECT u AS promo_usage, count(*) AS buyer_count, 100.0 * count(*) / (SELECT count(*) FROM u) AS pct
FROM u GROUP BY u
