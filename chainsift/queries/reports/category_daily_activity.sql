-- uses: distinct_transactions
SELECT block_date, coalesce(wallet_category, 'unknown') AS category, count(*) AS transaction_count,
       count(DISTINCT from_address) AS wallets, sum(value) AS total_volume, avg(gas_price) AS avg_gas_price,
       count(*) FILTER (status = 1) / count(*) AS success_rate
FROM distinct_transactions LEFT JOIN published_wallets ON wallet_address = from_address
GROUP BY ALL
