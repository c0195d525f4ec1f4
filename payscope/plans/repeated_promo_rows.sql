WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
p AS (SELECT * FROM tx WHERE dpt_promotion_id <> 'no promotion' AND buyer_id IS NOT NULL),
r AS (SELECT dpt_id, transaction_updated_datetime, buyer_id, seller_id, dpt_promotion_id, transaction_created_datetime,
             row_number() OVER (PARTITION BY buyer_id, dpt_promotion_id
                                ORDER BY transaction_created_datetime, dpt_id, transaction_updated_datetime)
               AS consecutive_promo_count,
             count(*) OVER (PARTITION BY buyer_id, dpt_promotion_id) AS max_consecutive_count,
             (epoch_us(max(transaction_created_datetime) OVER (PARTITION BY buyer_id, dpt_promotion_id))
              - epoch_us(min(transaction_created_datetime) OVER (PARTITION BY buyer_id, dpt_promotion_id))) // 86400000000
               AS transaction_duration_days
      FROM p)
SELECT * FROM r WHERE max_consecutive_count >= 3
