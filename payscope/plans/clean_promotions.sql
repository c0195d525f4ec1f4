WITH p AS (SELECT DISTINCT * FROM promotions WHERE dpt_promotion_id IS NOT NULL)
SELECT dpt_promotion_id,
       CASE WHEN dpt_promotion_id = 'no promotion' THEN 'no promotion' ELSE coalesce(promotion_code, 'unknown') END AS promotion_code,
       CASE WHEN dpt_promotion_id = 'no promotion' THEN 'no promotion' ELSE coalesce(promotion_name, 'unknown') END AS promotion_name,
       transaction_promo_cashback_amount
FROM p
