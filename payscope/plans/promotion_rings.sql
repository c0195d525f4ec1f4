WITH RECURSIVE cur AS (SELECT * FROM payment_transactions
        QUALIFY row_number() OVER (PARTITION BY dpt_id ORDER BY transaction_updated_datetime DESC) = 1),
used AS (SELECT DISTINCT buyer_id AS b, dpt_promotion_id AS p FROM cur
         WHERE buyer_id IS NOT NULL AND dpt_promotion_id IS NOT NULL AND dpt_promotion_id <> 'no promotion'),
sizes AS (SELECT b, count(*) AS n FROM used GROUP BY b),
pairs AS (SELECT x.b AS buyer_a, y.b AS buyer_b, count(*) AS shared FROM used x JOIN used y ON x.p = y.p AND x.b < y.b GROUP BY ALL),
matching AS (SELECT buyer_a, buyer_b, shared, shared / (s.n + t.n - shared) AS similarity
             FROM pairs JOIN sizes s ON s.b = buyer_a JOIN sizes t ON t.b = buyer_b WHERE shared >= 2 AND shared / (s.n + t.n - shared) >= 0.5),
adj AS (SELECT buyer_a AS u, buyer_b AS v FROM matching UNION ALL SELECT buyer_b, buyer_a FROM matching),
reach(id, r) AS (SELECT u, u FROM adj UNION SELECT adj.v, reach.r FROM reach JOIN adj ON reach.id = adj.u)
SELECT (SELECT min(r) FROM reach WHERE id = buyer_a) AS ring_id, buyer_a, buyer_b, shared AS shared_promotions, similarity FROM matching
