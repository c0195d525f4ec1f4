WITH cur AS (SELECT *, date_trunc('month', transaction_created_datetime)::DATE AS m FROM payment_transactions
        QUALIFY row_number() OVER (PARTITION BY dpt_id ORDER BY transaction_updated_datetime DESC) = 1),
sides AS (
    SELECT buyer_id AS company_id, seller_id AS partner, m, 1 AS made, 0 AS received, coalesce(transaction_amount, 0) AS out_amount, 0 AS in_amount,
           (coalesce(dpt_promotion_id, 'no promotion') <> 'no promotion')::INT AS promo FROM cur WHERE buyer_id IS NOT NULL
    UNION ALL
    SELECT seller_id, buyer_id, m, 0, 1, 0, coalesce(transaction_amount, 0), 0 FROM cur WHERE seller_id IS NOT NULL),
grid AS (SELECT company_id, unnest(generate_series(min(m), (SELECT max(m) FROM cur), INTERVAL 1 MONTH))::DATE AS m FROM sides GROUP BY company_id),
sums AS (SELECT company_id, m, sum(made) AS made, sum(received) AS received, sum(out_amount) AS out_amount, sum(in_amount) AS in_amount, sum(promo) AS promo
         FROM sides GROUP BY ALL),
met AS (SELECT company_id, partner, min(m) AS m FROM sides WHERE partner <> company_id GROUP BY ALL),
fresh AS (SELECT company_id, m, count(*) AS n FROM met GROUP BY ALL),
flags AS (SELECT company_id, max(user_fraud_flag) AS flag FROM companies GROUP BY 1)
SELECT company_id, strftime(m, '%Y-%m') AS month, coalesce(made, 0) AS payments_made, coalesce(received, 0) AS payments_received,
       coalesce(out_amount, 0) AS amount_made, coalesce(in_amount, 0) AS amount_received, coalesce(promo, 0) AS promo_payments,
       coalesce(n, 0) AS new_partners, sum(coalesce(n, 0)) OVER (PARTITION BY company_id ORDER BY m) AS partners_to_date, flag AS user_fraud_flag
FROM grid LEFT JOIN sums USING (company_id, m) LEFT JOIN fresh USING (company_id, m) LEFT JOIN flags USING (company_id)
