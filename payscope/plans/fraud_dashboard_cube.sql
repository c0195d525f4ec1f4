WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d), co AS (SELECT company_id, user_fraud_flag, blacklist_account_flag, company_kyc_status_name,
              company_kyb_status_name, company_phone_verified_flag, company_email_verified_flag,
              testing_account_flag, coalesce(company_type_group, 'unknown') AS company_type_group,
              company_registered_datetime FROM (SELECT DISTINCT * FROM companies)),
f AS (SELECT DISTINCT company_id FROM co WHERE user_fraud_flag = 1),
r AS (SELECT strftime(transaction_created_datetime, '%Y-%m') AS month, payment_method_name,
             CASE WHEN buyer_id IN (SELECT company_id FROM f) OR seller_id IN (SELECT company_id FROM f) THEN 1 ELSE 0 END
               AS is_fraud,
             transaction_amount, dpt_promotion_id FROM tx)
SELECT CAST(GROUPING(month, payment_method_name, is_fraud) AS INTEGER) AS grouping_level, month, payment_method_name,
       is_fraud, count(*) AS transaction_count, sum(transaction_amount) AS total_amount,
       count(*) FILTER (WHERE dpt_promotion_id <> 'no promotion') AS promo_transactions
FROM r GROUP BY CUBE (month, payment_method_name, is_fraud)
