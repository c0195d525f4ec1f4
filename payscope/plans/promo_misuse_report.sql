WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d)
SELECT buyer_id, dpt_promotion_id, count(*) AS consecutive_count,
       CAST(CAST(max(transaction_created_datetime) AS DATE) - CAST(min(transaction_created_datetime) AS DATE) AS INTEGER)
         AS transaction_duration_days,
       'Penggunaan promosi berulang melebihi ambang batas' AS misuse_reason
FROM tx WHERE dpt_promotion_id <> 'no promotion' GROUP BY 1, 2 HAVING count(*) >= 3
