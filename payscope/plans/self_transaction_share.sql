WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
f AS (SELECT *, coalesce(buyer_id = seller_id, false) AS s, dpt_promotion_id <> 'no promotion' AS p FROM tx)
SELECT count(*) AS total_transactions,
       count(*) FILTER (WHERE s) AS self_transactions,
       100.0 * count(*) FILTER (WHERE s) / nullif(count(*), 0) AS self_pct,
       count(*) FILTER (WHERE s AND NOT p) AS self_no_promo,
       100.0 * count(*) FILTER (WHERE s AND NOT p) / nullif(count(*), 0) AS self_no_promo_pct,
       count(*) FILTER (WHERE s AND p) AS self_promo,
       100.0 * count(*) FILTER (WHERE s AND p) / nullif(count(*), 0) AS self_promo_pct,
       count(DISTINCT buyer_id) FILTER (WHERE s AND p) AS self_promo_buyers
FROM f
