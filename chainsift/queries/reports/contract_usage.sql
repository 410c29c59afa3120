-- uses: distinct_transactions
SELECT to_address AS contract, lower(left(input_data, 10)) AS method_id, count(*) AS calls,
       count(DISTINCT from_address) AS callers, count(*) FILTER (status = 1) / count(*) AS success_rate,
       sum(value) AS total_volume, avg(gas_used) AS avg_gas_used, count(*) FILTER (score >= 0.7) AS top_wallet_calls
FROM distinct_transactions LEFT JOIN published_wallets ON wallet_address = from_address
WHERE to_address <> '' AND length(input_data) >= 10
GROUP BY ALL
