WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
g AS (SELECT *, coalesce((epoch_us(transaction_created_datetime) - epoch_us(lag(transaction_created_datetime)
             OVER (PARTITION BY buyer_id ORDER BY transaction_created_datetime, dpt_id, transaction_updated_datetime)))
             / 1000000.0, 0.0) AS time_diff
      FROM tx WHERE buyer_id IS NOT NULL),
s AS (SELECT buyer_id, count(*) AS n,
             quantile_cont(time_diff, 0.25) AS g1, quantile_cont(time_diff, 0.5) AS gm, quantile_cont(time_diff, 0.75) AS g3,
             quantile_cont(transaction_amount, 0.25) AS a1, quantile_cont(transaction_amount, 0.5) AS am,
             quantile_cont(transaction_amount, 0.75) AS a3
      FROM g GROUP BY buyer_id),
m AS (SELECT g.dpt_id, g.transaction_updated_datetime, g.buyer_id, g.seller_id, g.transaction_created_datetime,
             g.transaction_amount, g.time_diff,
             CAST(coalesce(s.n >= 5 AND g.time_diff > 0 AND g.time_diff < 0.1 * s.gm, false) AS INTEGER) AS burst_activity,
             CAST(coalesce(s.n >= 5 AND g.time_diff > s.gm + 1.5 * (s.g3 - s.g1), false) AS INTEGER) AS unusual_gap,
             CAST(coalesce(s.n >= 5 AND (g.transaction_amount < s.am - 1.5 * (s.a3 - s.a1)
                                         OR g.transaction_amount > s.am + 1.5 * (s.a3 - s.a1)), false) AS INTEGER)
               AS burst_amount
      FROM g JOIN s USING (buyer_id)),
co AS (SELECT company_id, user_fraud_flag FROM (SELECT DISTINCT * FROM companies)),
j AS (SELECT m.*, strftime(m.transaction_created_datetime, '%Y-%m') AS report_month,
             coalesce(b.user_fraud_flag = 1 OR s.user_fraud_flag = 1, false) AS fr,
             m.burst_amount = 1 AND (m.burst_activity = 1 OR m.unusual_gap = 1) AS su
      FROM m LEFT JOIN co b ON m.buyer_id = b.company_id LEFT JOIN co s ON m.seller_id = s.company_id),
f AS (SELECT report_month, CAST(round_even(sum(transaction_amount) FILTER (WHERE fr), 0) AS BIGINT) AS fraud_transaction_amounts,
             count(DISTINCT buyer_id) FILTER (WHERE fr) + count(DISTINCT seller_id) FILTER (WHERE fr) AS fraud_users
      FROM j GROUP BY 1),
p AS (SELECT report_month, buyer_id, seller_id, bool_or(fr) AS pf, bool_or(su) AS ps FROM j
      WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY 1, 2, 3),
pc AS (SELECT report_month, count(*) FILTER (WHERE pf) AS fraud_transactions,
              count(*) FILTER (WHERE ps AND NOT pf) AS suspicious_buyer_seller_pairs FROM p GROUP BY 1)
, t AS (SELECT f.report_month, f.fraud_transaction_amounts, f.fraud_users, coalesce(pc.fraud_transactions, 0) AS fraud_transactions,
       coalesce(pc.suspicious_buyer_seller_pairs, 0) AS suspicious_buyer_seller_pairs
FROM f LEFT JOIN pc USING (report_month))
SELECT '2024-03' AS report_month, t.fraud_transaction_amounts, coalesce(t.fraud_users, 0) AS fraud_users,
       coalesce(t.fraud_transactions, 0) AS fraud_transactions,
       coalesce(t.suspicious_buyer_seller_pairs, 0) AS suspicious_buyer_seller_pairs
FROM (SELECT 1) one LEFT JOIN t ON t.report_month = '2024-03'
