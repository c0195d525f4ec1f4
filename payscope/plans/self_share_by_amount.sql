WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
edges AS (SELECT * FROM (VALUES (0, 0.0, 0.0), (1, 0.0, 1e3), (2, 1e3, 1e4), (3, 1e4, 1e5), (4, 1e5, 1e6),
          (5, 1e6, 1e7), (6, 1e7, 1e8), (7, 1e8, 1e9), (8, 1e9, 1e10), (9, 1e10, 3e10)) AS e(bin_index, lo, hi)),
j AS (SELECT e.bin_index, tx.transaction_amount, coalesce(tx.buyer_id = tx.seller_id, false) AS s
      FROM edges e LEFT JOIN tx ON (e.bin_index = 0 AND tx.transaction_amount = 0)
         OR (e.bin_index > 0 AND tx.transaction_amount > e.lo AND tx.transaction_amount <= e.hi))
SELECT bin_index, count(transaction_amount) AS transaction_count,
       count(transaction_amount) FILTER (WHERE s) AS self_transactions,
       coalesce(100.0 * count(transaction_amount) FILTER (WHERE s) / nullif(count(transaction_amount), 0), 0.0) AS self_pct
FROM j GROUP BY bin_index
