SELECT from_address, count(*) AS transaction_count, avg(gas_price) AS avg_gas_price,
       list(gas_price ORDER BY gas_price)[(9 * count(*) + 9) // 10] AS gas_price_90th,
       avg_gas_price / nullif(gas_price_90th, 0) AS gas_efficiency
FROM blockchain_transactions
GROUP BY from_address
