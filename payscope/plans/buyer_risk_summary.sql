WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d), co AS (SELECT company_id, user_fraud_flag, blacklist_account_flag, company_kyc_status_name,
              company_kyb_status_name, company_phone_verified_flag, company_email_verified_flag,
              testing_account_flag, coalesce(company_type_group, 'unknown') AS company_type_group,
              company_registered_datetime FROM (SELECT DISTINCT * FROM companies)),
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
u AS (SELECT buyer_id, dpt_promotion_id, count(*) AS c FROM tx WHERE buyer_id IS NOT NULL GROUP BY 1, 2),
pe AS (SELECT buyer_id, CAST(max(CASE WHEN dpt_promotion_id <> 'no promotion' AND c > 3 THEN 1 ELSE 0 END) AS INTEGER) AS e
       FROM u GROUP BY buyer_id),
fl AS (SELECT DISTINCT company_id FROM co WHERE user_fraud_flag = 1 OR blacklist_account_flag = 1),
fs AS (SELECT buyer_id, count(DISTINCT seller_id) AS k FROM tx
       WHERE buyer_id IS NOT NULL AND seller_id <> buyer_id AND seller_id IN (SELECT company_id FROM fl) GROUP BY 1),
own AS (SELECT company_id AS buyer_id, max(user_fraud_flag) AS f FROM co GROUP BY 1),
base AS (SELECT buyer_id, count(*) AS transaction_count, count(*) FILTER (WHERE seller_id = buyer_id) AS self_transaction_count
         FROM tx WHERE buyer_id IS NOT NULL GROUP BY 1),
sus AS (SELECT buyer_id, count(*) FILTER (WHERE burst_amount = 1 AND (burst_activity = 1 OR unusual_gap = 1)) AS k
        FROM m GROUP BY 1)
SELECT base.buyer_id, base.transaction_count, base.self_transaction_count, coalesce(sus.k, 0) AS suspicious_row_count,
       coalesce(pe.e, 0) AS is_promotion_exploitation, coalesce(fs.k, 0) AS flagged_seller_count,
       own.f AS user_fraud_flag
FROM base LEFT JOIN sus USING (buyer_id) LEFT JOIN pe USING (buyer_id) LEFT JOIN fs USING (buyer_id)
LEFT JOIN own USING (buyer_id)
