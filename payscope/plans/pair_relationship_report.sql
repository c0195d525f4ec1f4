WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
r AS (SELECT * FROM tx WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL),
q AS (SELECT buyer_id, seller_id, count(*) AS frequency, max(transaction_amount) AS mx,
             quantile_cont(transaction_amount, 0.25) AS q1, quantile_cont(transaction_amount, 0.75) AS q3
      FROM r GROUP BY 1, 2)
SELECT q.buyer_id, q.seller_id, CAST(q.buyer_id = q.seller_id AS INTEGER) AS is_self_transaction, q.frequency,
       CAST(round_even(q.mx, 0) AS DOUBLE) AS max_amount, CAST(round_even(q.q3 + 1.5 * (q.q3 - q.q1), 0) AS DOUBLE) AS upper_bound,
       (SELECT count(*) FROM r WHERE r.buyer_id = q.buyer_id AND r.seller_id = q.seller_id
          AND r.transaction_amount > q.q3 + 1.5 * (q.q3 - q.q1)) AS count_above_upperbound
FROM q
