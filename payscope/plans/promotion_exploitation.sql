WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
u AS (SELECT buyer_id, dpt_promotion_id, count(*) AS c FROM tx WHERE buyer_id IS NOT NULL GROUP BY 1, 2)
SELECT buyer_id AS company_id,
       CAST(max(CASE WHEN dpt_promotion_id <> 'no promotion' AND c > 3 THEN 1 ELSE 0 END) AS INTEGER)
         AS is_promotion_exploitation
FROM u GROUP BY buyer_id
