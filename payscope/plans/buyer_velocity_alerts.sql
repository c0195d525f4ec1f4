WITH cur AS (SELECT * REPLACE (coalesce(dpt_promotion_id, 'no promotion') AS dpt_promotion_id) FROM payment_transactions
        QUALIFY row_number() OVER (PARTITION BY dpt_id ORDER BY transaction_updated_datetime DESC) = 1),
counted AS (
    SELECT dpt_id, buyer_id, transaction_created_datetime,
           count(*) OVER (PARTITION BY buyer_id ORDER BY epoch_us(transaction_created_datetime)
                          RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS payments_last_hour,
           count(*) OVER (PARTITION BY buyer_id ORDER BY epoch_us(transaction_created_datetime)
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 3600000000 PRECEDING) AS history,
           (epoch_us(transaction_created_datetime) - epoch_us(min(transaction_created_datetime) OVER (PARTITION BY buyer_id))) / 3.6e9 AS hours
    FROM cur WHERE buyer_id IS NOT NULL)
SELECT dpt_id, buyer_id, transaction_created_datetime, payments_last_hour, history / hours AS usual_hourly_rate
FROM counted WHERE history >= 5 AND payments_last_hour >= 3 AND payments_last_hour > 10 * (history / hours)
