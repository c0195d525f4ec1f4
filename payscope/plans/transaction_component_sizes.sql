WITH RECURSIVE d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d)
, edges AS (SELECT DISTINCT least(buyer_id, seller_id) AS src, greatest(buyer_id, seller_id) AS dst FROM tx
WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL AND buyer_id <> seller_id),
adj AS (SELECT src AS u, dst AS v FROM edges UNION ALL SELECT dst, src FROM edges),
reach(id, r) AS (
    SELECT u, u FROM adj
    UNION
    SELECT adj.v, reach.r FROM reach JOIN adj ON reach.id = adj.u),
labels AS (SELECT id, min(r) AS component FROM reach GROUP BY id)
SELECT component, count(*) AS vertex_count,
       rank() OVER (ORDER BY count(*) DESC, component) AS size_rank
FROM labels GROUP BY component
