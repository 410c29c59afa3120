WITH hours AS (
    SELECT from_address, count(*) AS sent, count(*) FILTER (gas_price > 100000000000) AS high_gas
    FROM blockchain_transactions GROUP BY from_address, to_address, date_trunc('hour', block_timestamp)
)
SELECT from_address, sum(sent)::BIGINT AS transaction_count, sum(high_gas)::BIGINT AS high_gas_transactions,
       count(*) FILTER (sent > 5) AS potential_sandwich_attacks,
       (0.6e0 * high_gas_transactions + 0.4e0 * potential_sandwich_attacks) / transaction_count AS mev_score
FROM hours
GROUP BY from_address
