WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
d2 AS (SELECT CAST(transaction_created_datetime AS DATE) AS day, sum(transaction_amount) AS total FROM tx GROUP BY 1),
pk AS (SELECT day FROM d2 ORDER BY total DESC NULLS LAST, day LIMIT 1),
r AS (SELECT tx.*, pk.day AS peak_date FROM tx JOIN pk ON CAST(tx.transaction_created_datetime AS DATE) = pk.day)
SELECT r.*, CASE WHEN transaction_amount IS NULL THEN NULL
                 ELSE rank() OVER (ORDER BY transaction_amount DESC NULLS LAST) END AS amount_rank
FROM r
