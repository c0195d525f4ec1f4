WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
b AS (SELECT printf('%02d:00 - %02d:00', hour(transaction_created_datetime), (hour(transaction_created_datetime) + 1) % 24)
             AS time_range, count(*) AS c
      FROM tx WHERE hour(transaction_created_datetime) < 9 OR hour(transaction_created_datetime) > 16
      GROUP BY CAST(transaction_created_datetime AS DATE), 1 HAVING count(*) >= 12)
SELECT time_range, CAST(floor(avg(c) + 0.5) AS BIGINT) AS avg_transaction_count FROM b GROUP BY time_range
