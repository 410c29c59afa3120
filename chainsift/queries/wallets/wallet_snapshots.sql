-- uses: latest_balances
WITH snapshots AS (
    SELECT from_address AS address, count(*) AS transaction_count, sum(value) AS total_volume,
           count(*) FILTER (status = 1) / count(*) AS success_rate, avg(gas_price) AS avg_gas_price,
           count(DISTINCT nullif(to_address, '')) AS unique_contracts,
           min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen, coalesce(max(balance), 0) AS balance
    FROM blockchain_transactions LEFT JOIN latest_balances ON holder = lower(from_address)
    GROUP BY from_address
)
SELECT *, least(if(total_volume > 10000, 0.3e0, 0) + if(success_rate > 0.75, 0.25 * success_rate, 0)
                + if(balance > 100, 0.2 * least(balance::DOUBLE / 1000, 1), 0)
                + 0.15 * least(transaction_count / 100, 1) + 0.1 * least(unique_contracts / 50, 1), 1) AS snapshot_score
FROM snapshots
