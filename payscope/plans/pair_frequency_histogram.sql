WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
p AS (SELECT count(*) AS f FROM tx WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY buyer_id, seller_id),
edges AS (SELECT * FROM (VALUES (1, 0, 5), (2, 5, 10), (3, 10, 20), (4, 20, 30), (5, 30, 40), (6, 40, 50), (7, 50, 100),
          (8, 100, 150), (9, 150, 200), (10, 200, 250), (11, 250, 300), (12, 300, 350), (13, 350, 1250), (14, 1250, 1300))
          AS e(bin_index, lower_bound, upper_bound))
SELECT e.bin_index, CAST(e.lower_bound AS BIGINT) AS lower_bound, CAST(e.upper_bound AS BIGINT) AS upper_bound,
       count(p.f) AS pair_count, 100.0 * count(p.f) / nullif((SELECT count(*) FROM p), 0) AS pct
FROM edges e LEFT JOIN p ON p.f > e.lower_bound AND p.f <= e.upper_bound
GROUP BY e.bin_index, e.lower_bound, e.upper_bound
