WITH cur AS (SELECT * REPLACE (coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id) FROM payment_transactions
        QUALIFY row_number() OVER (PARTITION BY dpt_id ORDER BY transaction_updated_datetime DESC) = 1),
p AS (SELECT seller_id, buyer_id, count(*) AS n, coalesce(sum(transaction_amount), 0) AS v FROM cur WHERE seller_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT seller_id, buyer_id AS top_buyer_id, v AS top_buyer_amount FROM p WHERE buyer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY v DESC, buyer_id) = 1),
s AS (SELECT seller_id, CAST(sum(n) AS BIGINT) AS transaction_count, count(buyer_id) AS buyer_count, sum(v) AS total_amount FROM p GROUP BY 1)
SELECT seller_id, transaction_count, buyer_count, total_amount, top_buyer_id, top_buyer_amount,
       CASE WHEN total_amount > 0 THEN 100 * top_buyer_amount / total_amount END AS top_buyer_share_pct,
       CAST(coalesce(top_buyer_id = seller_id, false) AS INT) AS is_self_transaction
FROM s LEFT JOIN t USING (seller_id)
