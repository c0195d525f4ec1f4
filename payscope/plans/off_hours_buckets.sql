WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d)
SELECT CAST(transaction_created_datetime AS DATE) AS transaction_date, CAST(hour(transaction_created_datetime) AS INTEGER) AS hour,
       printf('%02d:00 - %02d:00', hour(transaction_created_datetime), (hour(transaction_created_datetime) + 1) % 24) AS time_range,
       count(*) AS transaction_count
FROM tx WHERE hour(transaction_created_datetime) < 9 OR hour(transaction_created_datetime) > 16
GROUP BY 1, 2, 3 HAVING count(*) >= 12
