-- uses: alerted_transactions
SELECT block_timestamp::DATE AS block_date, count(*) AS transaction_count,
       count(DISTINCT from_address) AS unique_wallets, sum(value) AS total_volume, avg(score) AS avg_score,
       count(*) FILTER (severity = 'CRITICAL') AS critical_alerts, count(*) FILTER (severity = 'HIGH') AS high_alerts
FROM alerted_transactions
GROUP BY ALL
ORDER BY block_date DESC
