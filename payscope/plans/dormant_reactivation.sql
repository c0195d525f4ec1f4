WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d), co AS (SELECT company_id, user_fraud_flag, blacklist_account_flag, company_kyc_status_name,
              company_kyb_status_name, company_phone_verified_flag, company_email_verified_flag,
              testing_account_flag, coalesce(company_type_group, 'unknown') AS company_type_group,
              company_registered_datetime FROM (SELECT DISTINCT * FROM companies)),
fl AS (SELECT company_id, max(user_fraud_flag) AS ff, max(blacklist_account_flag) AS bf FROM co GROUP BY 1),
o AS (SELECT *, lag(transaction_created_datetime) OVER (PARTITION BY buyer_id
             ORDER BY transaction_created_datetime, dpt_id, transaction_updated_datetime) AS previous_created
      FROM tx WHERE buyer_id IS NOT NULL)
SELECT o.dpt_id, o.transaction_updated_datetime, o.buyer_id, o.seller_id, o.transaction_created_datetime,
       o.previous_created, (epoch_us(o.transaction_created_datetime) - epoch_us(o.previous_created)) // 86400000000 AS idle_days,
       b.ff AS buyer_fraud_flag, b.bf AS buyer_blacklist_flag, s.ff AS seller_fraud_flag, s.bf AS seller_blacklist_flag
FROM o LEFT JOIN fl b ON o.buyer_id = b.company_id LEFT JOIN fl s ON o.seller_id = s.company_id
WHERE o.previous_created IS NOT NULL
  AND epoch_us(o.transaction_created_datetime) - epoch_us(o.previous_created) >= 30 * 86400000000
