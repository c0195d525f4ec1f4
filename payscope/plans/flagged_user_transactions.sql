WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d), co AS (SELECT company_id, user_fraud_flag, blacklist_account_flag, company_kyc_status_name,
              company_kyb_status_name, company_phone_verified_flag, company_email_verified_flag,
              testing_account_flag, coalesce(company_type_group, 'unknown') AS company_type_group,
              company_registered_datetime FROM (SELECT DISTINCT * FROM companies))
SELECT tx.dpt_id, tx.buyer_id, tx.seller_id, tx.transaction_amount, tx.payment_method_name, tx.payment_provider_name,
       tx.transaction_created_datetime, tx.dpt_promotion_id, tx.transaction_updated_datetime,
       b.user_fraud_flag AS buyer_fraud_flag, b.blacklist_account_flag AS buyer_blacklist_flag,
       s.user_fraud_flag AS seller_fraud_flag, s.blacklist_account_flag AS seller_blacklist_flag,
       CAST(coalesce(tx.buyer_id = tx.seller_id, false) AS INTEGER) AS is_self_transaction
FROM tx LEFT JOIN co b ON tx.buyer_id = b.company_id LEFT JOIN co s ON tx.seller_id = s.company_id
WHERE b.user_fraud_flag = 1 OR b.blacklist_account_flag = 1 OR s.user_fraud_flag = 1 OR s.blacklist_account_flag = 1
