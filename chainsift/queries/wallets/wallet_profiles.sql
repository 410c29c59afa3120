SELECT from_address, count(*) AS transaction_count, sum(value) AS total_volume,
       avg(value::DOUBLE) AS avg_transaction_value, stddev_samp(value::DOUBLE) AS value_volatility,
       avg(gas_price) AS avg_gas_price, count(*) FILTER (status = 1) AS successful_transactions,
       count(DISTINCT to_address) AS unique_recipients, count(DISTINCT contract_address) AS unique_contracts,
       successful_transactions / transaction_count AS success_rate,
       unique_recipients / transaction_count AS recipient_diversity,
       unique_contracts / transaction_count AS contract_interaction_rate,
       min(block_timestamp) AS first_transaction, max(block_timestamp) AS last_transaction,
       (last_transaction::DATE - first_transaction::DATE)::INTEGER AS activity_days,
       transaction_count / greatest(activity_days, 1) AS transactions_per_day
FROM blockchain_transactions
GROUP BY from_address
