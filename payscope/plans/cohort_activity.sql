WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
b AS (SELECT buyer_id, transaction_created_datetime AS t FROM tx WHERE buyer_id IS NOT NULL),
c AS (SELECT buyer_id, min(t) AS first_t FROM b GROUP BY 1),
a AS (SELECT DISTINCT b.buyer_id, strftime(c.first_t, '%Y-%m') AS cohort_month,
             CAST((year(b.t) * 12 + month(b.t)) - (year(c.first_t) * 12 + month(c.first_t)) AS INTEGER) AS months_since
      FROM b JOIN c USING (buyer_id)),
s AS (SELECT strftime(first_t, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT a.cohort_month, a.months_since, count(*) AS active_buyers, s.cohort_size,
       100.0 * count(*) / s.cohort_size AS retention_pct
FROM a JOIN s USING (cohort_month) GROUP BY a.cohort_month, a.months_since, s.cohort_size
