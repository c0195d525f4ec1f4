WITH cur AS (SELECT * REPLACE (coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id) FROM payment_transactions
        QUALIFY row_number() OVER (PARTITION BY dpt_id ORDER BY transaction_updated_datetime DESC) = 1),
r AS (SELECT DISTINCT * FROM payment_requests),
l AS (SELECT DISTINCT * FROM request_payments)
SELECT r.request_id, any_value(r.company_id) AS company_id, any_value(r.total_fee_amount) AS total_fee_amount,
       count(c.dpt_id) AS payment_count, sum(c.transaction_amount) AS paid_amount,
       min(c.transaction_created_datetime) AS first_paid,
       CASE WHEN sum(c.transaction_amount) > 0 THEN 100 * any_value(r.total_fee_amount) / sum(c.transaction_amount) END AS fee_pct,
       count(*) FILTER (WHERE c.seller_id <> r.company_id) AS other_seller_count
FROM r LEFT JOIN l USING (request_id) LEFT JOIN cur c ON c.dpt_id = l.dpt_id
GROUP BY r.request_id
