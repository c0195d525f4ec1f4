WITH RECURSIVE d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d), co AS (SELECT company_id, user_fraud_flag, blacklist_account_flag, company_kyc_status_name,
              company_kyb_status_name, company_phone_verified_flag, company_email_verified_flag,
              testing_account_flag, coalesce(company_type_group, 'unknown') AS company_type_group,
              company_registered_datetime FROM (SELECT DISTINCT * FROM companies))
, fe AS (SELECT tx.buyer_id, tx.seller_id
FROM tx LEFT JOIN co b ON tx.buyer_id = b.company_id LEFT JOIN co s ON tx.seller_id = s.company_id
WHERE tx.buyer_id IS NOT NULL AND tx.seller_id IS NOT NULL AND tx.buyer_id <> tx.seller_id
  AND (b.user_fraud_flag = 1 OR b.blacklist_account_flag = 1
       OR coalesce(s.user_fraud_flag, 1) = 1 OR coalesce(s.blacklist_account_flag, 1) = 1)),
edges AS (SELECT DISTINCT least(buyer_id, seller_id) AS src, greatest(buyer_id, seller_id) AS dst FROM fe),
adj AS (SELECT src AS u, dst AS v FROM edges UNION ALL SELECT dst, src FROM edges),
reach(id, r) AS (
    SELECT u, u FROM adj
    UNION
    SELECT adj.v, reach.r FROM reach JOIN adj ON reach.id = adj.u),
labels AS (SELECT id, min(r) AS component FROM reach GROUP BY id)
SELECT component, count(*) AS vertex_count,
       rank() OVER (ORDER BY count(*) DESC, component) AS size_rank
FROM labels GROUP BY component
