WITH d AS (SELECT DISTINCT * FROM payment_transactions),
x AS (SELECT CAST(transaction_created_datetime AS DATE) AS day, 'transaction_amount' AS column_name, transaction_amount AS v FROM d
      UNION ALL SELECT CAST(transaction_created_datetime AS DATE), 'transaction_created_datetime', epoch_us(transaction_created_datetime) / 1e6 FROM d
      UNION ALL SELECT CAST(transaction_created_datetime AS DATE), 'transaction_updated_datetime', epoch_us(transaction_updated_datetime) / 1e6 FROM d)
SELECT day, column_name, count(v) AS value_count, avg(v) AS mean,
       CASE WHEN column_name = 'transaction_amount' THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM x GROUP BY GROUPING SETS ((day, column_name), (column_name))
