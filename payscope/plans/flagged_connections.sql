WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d), co AS (SELECT company_id, user_fraud_flag, blacklist_account_flag, company_kyc_status_name,
              company_kyb_status_name, company_phone_verified_flag, company_email_verified_flag,
              testing_account_flag, coalesce(company_type_group, 'unknown') AS company_type_group,
              company_registered_datetime FROM (SELECT DISTINCT * FROM companies)),
j AS (SELECT tx.*, b.user_fraud_flag AS bf, b.blacklist_account_flag AS bb, s.user_fraud_flag AS sf,
             s.blacklist_account_flag AS sb
      FROM tx LEFT JOIN co b ON tx.buyer_id = b.company_id LEFT JOIN co s ON tx.seller_id = s.company_id
      WHERE b.user_fraud_flag = 1 OR b.blacklist_account_flag = 1 OR s.user_fraud_flag = 1 OR s.blacklist_account_flag = 1)
SELECT buyer_id, seller_id, CAST(coalesce(buyer_id = seller_id, false) AS INTEGER) AS is_self_transaction,
       count(*) AS total_transactions, sum(transaction_amount) AS total_amount,
       min(transaction_created_datetime) AS first_transaction, max(transaction_created_datetime) AS last_transaction,
       (epoch_us(max(transaction_created_datetime)) - epoch_us(min(transaction_created_datetime))) // 86400000000
         AS duration_days,
       max(bf) AS buyer_fraud_flag, max(bb) AS buyer_blacklist_flag, max(sf) AS seller_fraud_flag,
       max(sb) AS seller_blacklist_flag
FROM j GROUP BY buyer_id, seller_id
