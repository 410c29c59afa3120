-- uses: distinct_transactions
SELECT hash, from_address, count(*) OVER so_far AS transaction_count, sum(value) OVER so_far AS total_volume,
       count(*) FILTER (status = 1) OVER so_far / transaction_count AS success_rate,
       count(DISTINCT nullif(to_address, '')) OVER so_far AS unique_contracts,
       count(*) FILTER (gas_price > 100000000000) OVER so_far AS high_gas_transactions,
       0.3 * least(total_volume::DOUBLE / 1000, 1) + 0.25 * success_rate + 0.2 * least(transaction_count / 100, 1)
           + 0.15 * least(unique_contracts / 50, 1) + 0.1 * (high_gas_transactions / transaction_count) AS score
FROM distinct_transactions
WINDOW so_far AS (PARTITION BY from_address ORDER BY block_number, transaction_index NULLS LAST, hash)
