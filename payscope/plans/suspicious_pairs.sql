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
      FROM g JOIN s USING (buyer_id))
SELECT buyer_id, seller_id, count(*) AS suspicious_transaction_freq,
       CAST(round_even(coalesce(sum(transaction_amount), 0), 0) AS DOUBLE) AS total_transaction_amount
FROM m WHERE burst_amount = 1 AND (burst_activity = 1 OR unusual_gap = 1)
GROUP BY buyer_id, seller_id
