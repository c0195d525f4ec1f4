WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
v AS (SELECT transaction_amount AS a FROM tx WHERE transaction_amount IS NOT NULL),
q AS (SELECT quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.5) AS median, quantile_cont(a, 0.75) AS q3 FROM v)
SELECT q1, median, q3, q3 - q1 AS iqr,
       (SELECT min(a) FROM v WHERE a >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(a) FROM v WHERE a <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT count(*) FROM v WHERE a < q1 - 1.5 * (q3 - q1) OR a > q3 + 1.5 * (q3 - q1)) AS outlier_count,
       (SELECT count(*) FROM v) AS n
FROM q
