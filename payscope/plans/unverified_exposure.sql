WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d), co AS (SELECT company_id, user_fraud_flag, blacklist_account_flag, company_kyc_status_name,
              company_kyb_status_name, company_phone_verified_flag, company_email_verified_flag,
              testing_account_flag, coalesce(company_type_group, 'unknown') AS company_type_group,
              company_registered_datetime FROM (SELECT DISTINCT * FROM companies)),
u AS (SELECT * FROM co WHERE company_phone_verified_flag = 0 AND company_email_verified_flag = 0
  AND testing_account_flag = 0 AND company_kyc_status_name = 'BELUM_VALIDASI'
  AND company_kyb_status_name = 'BELUM_VALIDASI')
SELECT (SELECT count(*) FROM tx JOIN u ON tx.buyer_id = u.company_id) AS buyer_transactions,
       (SELECT count(*) FROM tx JOIN u ON tx.seller_id = u.company_id) AS seller_transactions,
       (SELECT count(*) FROM tx) AS total_transactions
