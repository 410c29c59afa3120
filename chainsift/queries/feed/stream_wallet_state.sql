-- uses: accepted_messages
SELECT from_address AS address, count(*) AS transaction_count, sum(value) AS total_volume,
       coalesce(sum(gas_used), 0)::BIGINT AS total_gas_used, count(*) FILTER (status = 1) AS successful_transactions,
       count(DISTINCT nullif(to_address, '')) AS unique_contracts,
       count(*) FILTER (is_high_gas) AS high_gas_transactions,
       count(*) FILTER (is_large_transaction) AS large_transactions,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM accepted_messages
WHERE from_address <> ''
GROUP BY from_address
