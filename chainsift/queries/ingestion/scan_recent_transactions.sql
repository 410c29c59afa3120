WITH run AS (SELECT date_trunc('day', max(block_timestamp)) AS midnight FROM blockchain_transactions)
SELECT hash, block_number, transaction_index, block_timestamp, from_address, to_address, value, gas_price,
       gas_limit, input_data, gas_used, status, contract_address, token_transfers
FROM blockchain_transactions
WHERE block_timestamp BETWEEN (SELECT midnight - INTERVAL 7 DAY FROM run) AND (SELECT midnight FROM run)
