-- uses: accepted_messages
SELECT from_address, coalesce(to_address, '') AS to_address, date_trunc('hour', block_timestamp) AS hour_start,
       count(*) AS transaction_count, sum(value) AS total_volume, count(*) FILTER (is_high_gas) AS high_gas_transactions
FROM accepted_messages
WHERE from_address <> '' AND block_timestamp IS NOT NULL
GROUP BY ALL
HAVING count(*) > 5
