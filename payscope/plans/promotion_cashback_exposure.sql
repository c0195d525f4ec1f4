WITH cur AS (SELECT * REPLACE (coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id) FROM payment_transactions
        QUALIFY row_number() OVER (PARTITION BY dpt_id ORDER BY transaction_updated_datetime DESC) = 1),
m AS (SELECT DISTINCT buyer_id, dpt_promotion_id FROM (WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d)
SELECT buyer_id, dpt_promotion_id, count(*) AS consecutive_count,
       CAST(CAST(max(transaction_created_datetime) AS DATE) - CAST(min(transaction_created_datetime) AS DATE) AS INTEGER)
         AS transaction_duration_days,
       'Penggunaan promosi berulang melebihi ambang batas' AS misuse_reason
FROM tx WHERE dpt_promotion_id <> 'no promotion' GROUP BY 1, 2 HAVING count(*) >= 3)),
c AS (SELECT dpt_promotion_id, max(transaction_promo_cashback_amount) AS cashback_per_use FROM promotions GROUP BY 1),
u AS (SELECT cur.dpt_promotion_id, cur.buyer_id, CAST(m.dpt_promotion_id IS NOT NULL AS INT) AS is_misuse
      FROM cur LEFT JOIN m ON cur.buyer_id IS NOT DISTINCT FROM m.buyer_id AND cur.dpt_promotion_id = m.dpt_promotion_id
      WHERE cur.dpt_promotion_id <> 'no promotion')
SELECT u.dpt_promotion_id, is_misuse, count(*) AS payment_count, count(DISTINCT buyer_id) AS buyer_count,
       any_value(cashback_per_use) AS cashback_per_use, count(*) * any_value(cashback_per_use) AS cashback_amount
FROM u LEFT JOIN c ON c.dpt_promotion_id = u.dpt_promotion_id GROUP BY 1, 2
