WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
r AS (SELECT * FROM tx WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL),
q AS (SELECT buyer_id, seller_id, quantile_cont(transaction_amount, 0.25) AS q1, quantile_cont(transaction_amount, 0.75) AS q3
      FROM r GROUP BY 1, 2),
f AS (SELECT buyer_id, seller_id, greatest(0, round_even(q1 - 1.5 * (q3 - q1), 0)) AS lower_bound,
             round_even(q3 + 1.5 * (q3 - q1), 0) AS upper_bound FROM q)
SELECT r.dpt_id, r.transaction_updated_datetime, r.buyer_id, r.seller_id, r.transaction_amount,
       CAST(f.lower_bound AS DOUBLE) AS lower_bound, CAST(f.upper_bound AS DOUBLE) AS upper_bound
FROM r JOIN f USING (buyer_id, seller_id)
WHERE r.transaction_amount < f.lower_bound OR r.transaction_amount > f.upper_bound
