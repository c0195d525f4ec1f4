WITH cur AS (SELECT * REPLACE (coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id) FROM payment_transactions
        QUALIFY row_number() OVER (PARTITION BY dpt_id ORDER BY transaction_updated_datetime DESC) = 1),
misuse AS (WITH d AS (SELECT DISTINCT * FROM payment_transactions),
tx AS (SELECT dpt_id, buyer_id, seller_id, transaction_amount, payment_method_name, payment_provider_name,
              transaction_created_datetime, transaction_updated_datetime,
              coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id FROM d),
g AS (SELECT buyer_id, seller_id, dpt_promotion_id, count(*) AS count_promotion_usage,
             min(transaction_created_datetime) AS first_use, max(transaction_created_datetime) AS last_use
      FROM tx WHERE dpt_promotion_id <> 'no promotion' GROUP BY 1, 2, 3)
SELECT *, (epoch_us(last_use) - epoch_us(first_use)) // 86400000000 AS duration_days FROM g
WHERE count_promotion_usage >= 3 AND (epoch_us(last_use) - epoch_us(first_use)) // 86400000000 <= 30),
high AS (SELECT quantile_cont(transaction_amount, 0.99) AS q FROM cur),
recent AS (SELECT dpt_id, count(*) OVER (PARTITION BY buyer_id, seller_id ORDER BY epoch_us(transaction_created_datetime)
                                         RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS n FROM cur),
marked AS (
    SELECT c.dpt_id, c.buyer_id, c.seller_id, c.transaction_amount, c.transaction_created_datetime, c.dpt_promotion_id,
           CAST(coalesce(c.transaction_amount > high.q AND hour(c.transaction_created_datetime) NOT BETWEEN 9 AND 16, false) AS INT) AS high_value_off_hours,
           CAST(c.buyer_id IS NOT NULL AND c.seller_id IS NOT NULL AND recent.n >= 3 AS INT) AS rapid_repeat,
           CAST(m.dpt_promotion_id IS NOT NULL AS INT) AS promo_misuse
    FROM cur c CROSS JOIN high JOIN recent USING (dpt_id)
    LEFT JOIN misuse m ON c.buyer_id IS NOT DISTINCT FROM m.buyer_id AND c.seller_id IS NOT DISTINCT FROM m.seller_id
                      AND c.dpt_promotion_id = m.dpt_promotion_id),
alerts AS (SELECT *, high_value_off_hours + rapid_repeat + promo_misuse AS pattern_count FROM marked
           WHERE high_value_off_hours + rapid_repeat + promo_misuse > 0),
checks AS (
    SELECT company_id,
           bool_or(upper(trim(coalesce(company_kyc_status_name, ''))) <> 'SUDAH_VALIDASI'
                   OR upper(trim(coalesce(company_kyb_status_name, ''))) <> 'SUDAH_VALIDASI') AS incomplete,
           max(coalesce(testing_account_flag, 0)) AS test,
           max(CASE WHEN user_fraud_flag = 1 OR blacklist_account_flag = 1 THEN 1 ELSE 0 END) AS is_flagged
    FROM companies GROUP BY company_id),
parties AS (SELECT buyer_id AS company_id, transaction_amount FROM alerts
            UNION ALL SELECT seller_id, transaction_amount FROM alerts WHERE seller_id IS DISTINCT FROM buyer_id),
counted AS (SELECT company_id, count(*) AS alert_count, sum(transaction_amount) AS alert_amount FROM parties GROUP BY company_id)
SELECT row_number() OVER (ORDER BY alert_count DESC, company_id) AS queue_position, company_id, alert_count, alert_amount, is_flagged
FROM counted JOIN checks USING (company_id) WHERE incomplete AND test <> 1
