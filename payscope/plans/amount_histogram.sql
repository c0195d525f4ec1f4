WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
edges AS (SELECT * FROM (VALUES (0, 0.0, 0.0), (1, 0.0, 1e3), (2, 1e3, 1e4), (3, 1e4, 1e5), (4, 1e5, 1e6),
          (5, 1e6, 1e7), (6, 1e7, 1e8), (7, 1e8, 1e9), (8, 1e9, 1e10), (9, 1e10, 3e10))
          AS e(bin_index, lower_bound, upper_bound))
SELECT e.bin_index, e.lower_bound, e.upper_bound, count(tx.transaction_amount) AS transaction_count,
       100.0 * count(tx.transaction_amount) / nullif((SELECT count(*) FROM tx), 0) AS pct
FROM edges e LEFT JOIN tx ON (e.bin_index = 0 AND tx.transaction_amount = 0)
   OR (e.bin_index > 0 AND tx.transaction_amount > e.lower_bound AND tx.transaction_amount <= e.upper_bound)
GROUP BY e.bin_index, e.lower_bound, e.upper_bound
