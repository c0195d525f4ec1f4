WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
h AS (SELECT buyer_id, seller_id FROM tx WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) > 100)
SELECT count(*) AS heavy_pairs, count(*) FILTER (WHERE buyer_id = seller_id) AS self_pairs,
       100.0 * count(*) FILTER (WHERE buyer_id = seller_id) / nullif(count(*), 0) AS self_pct FROM h
