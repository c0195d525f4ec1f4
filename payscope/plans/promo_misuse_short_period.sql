WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
g AS (SELECT buyer_id, seller_id, dpt_promotion_id, count(*) AS count_promotion_usage,
             min(transaction_created_datetime) AS first_use, max(transaction_created_datetime) AS last_use
      FROM tx WHERE dpt_promotion_id <> 'no promotion' GROUP BY 1, 2, 3)
SELECT *, (epoch_us(last_use) - epoch_us(first_use)) // 86400000000 AS duration_days FROM g
WHERE count_promotion_usage >= 3 AND (epoch_us(last_use) - epoch_us(first_use)) // 86400000000 <= 30
