SELECT promotion_code, promotion_name, transaction_promo_cashback_amount FROM promotions
WHERE dpt_promotion_id IS NULL
