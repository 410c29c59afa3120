-- The accepted messages of the transaction topic, with their fields, flags and score.
-- uses: message_fields
SELECT message_id, received_at, payload,
       texts['hash'] AS hash, texts['from_address'] AS from_address, texts['to_address'] AS to_address,
       texts['input_data'] AS input_data, texts['contract_address'] AS contract_address,
       try_strptime(texts['block_timestamp'], '%Y-%m-%dT%H:%M:%S')::TIMESTAMPTZ AS block_timestamp,
       try_cast(numbers['block_number'] AS BIGINT) AS block_number, try_cast(numbers['status'] AS INTEGER) AS status,
       try_cast(numbers['gas_used'] AS BIGINT) AS gas_used, try_cast(numbers['gas_limit'] AS BIGINT) AS gas_limit,
       try_cast(numbers['value'] AS DECIMAL(36, 18)) AS stated_value, coalesce(stated_value, 0) AS value,
       try_cast(numbers['gas_price'] AS BIGINT) AS stated_gas_price, coalesce(stated_gas_price, 0) AS gas_price,
       value > 10 AS is_large_transaction,
       gas_price > 100000000000 AS is_high_gas,
       NOT list_contains(names, 'input_data') OR coalesce(input_data, '') <> '' AS has_contract_interaction,
       coalesce(json_array_length(payload, 'token_transfers'), 0) > 0 AS has_token_transfers,
       (if(is_large_transaction, 3, 0) + if(is_high_gas, 2, 0) + if(has_contract_interaction, 3, 0)
        + if(has_token_transfers, 2, 0)) / 10 AS score
FROM message_fields
WHERE feed = 'transactions'
  AND (stated_value IS NOT NULL OR NOT list_contains(names, 'value'))
  AND (stated_gas_price IS NOT NULL OR NOT list_contains(names, 'gas_price'))
