WITH co AS (SELECT company_id, user_fraud_flag, blacklist_account_flag, company_kyc_status_name,
              company_kyb_status_name, company_phone_verified_flag, company_email_verified_flag,
              testing_account_flag, coalesce(company_type_group, 'unknown') AS company_type_group,
              company_registered_datetime FROM (SELECT DISTINCT * FROM companies))
SELECT * FROM co
