WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
g AS (SELECT buyer_id, dpt_promotion_id, count(*) AS use_count, min(transaction_created_datetime) AS first_transaction_time,
             max(transaction_created_datetime) AS last_transaction_time
      FROM tx WHERE dpt_promotion_id <> 'no promotion' AND buyer_id IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) >= 3),
h AS (SELECT *, CAST(epoch_us(last_transaction_time) - epoch_us(first_transaction_time) AS DOUBLE) / 86400000000.0
             AS time_diff_days FROM g)
SELECT buyer_id, dpt_promotion_id, use_count, first_transaction_time, last_transaction_time, time_diff_days,
       CAST(buyer_id AS VARCHAR) || ' (Period: ' || printf('%.1f', round_even(time_diff_days, 1)) || ' days)'
         AS legend_label
FROM h
