WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
p AS (SELECT buyer_id, seller_id, ln(1 + count(*)) AS l FROM tx
      WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT min(l) AS lo, max(l) AS hi FROM p)
SELECT buyer_id, seller_id,
       CAST(CASE WHEN hi = lo THEN 1 ELSE round_even(1 + 4 * (l - lo) / (hi - lo), 0) END AS INTEGER) AS relationship_score
FROM p, b
