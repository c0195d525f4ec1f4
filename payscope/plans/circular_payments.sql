WITH cur AS (SELECT * REPLACE (coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id) FROM payment_transactions
        QUALIFY row_number() OVER (PARTITION BY dpt_id ORDER BY transaction_updated_datetime DESC) = 1),
links AS (SELECT buyer_id AS a, seller_id AS b, count(*) AS n, coalesce(sum(transaction_amount), 0) AS amount
          FROM cur WHERE buyer_id <> seller_id GROUP BY 1, 2)
SELECT x.a AS company_a, x.b AS company_b, NULL AS company_c, x.n + y.n AS transaction_count, least(x.amount, y.amount) AS circulated_amount
FROM links x JOIN links y ON y.a = x.b AND y.b = x.a WHERE x.a < x.b
UNION ALL
SELECT x.a, y.a, z.a, x.n + y.n + z.n, least(x.amount, y.amount, z.amount)
FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = y.b AND z.b = x.a WHERE x.a < y.a AND x.a < z.a AND y.a <> z.a
