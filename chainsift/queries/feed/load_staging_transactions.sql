-- uses: accepted_messages
SELECT hash, block_number, block_timestamp, from_address, to_address, value, gas_price, gas_limit, input_data,
       gas_used, status, contract_address,
       json_transform(payload -> 'token_transfers',
                      '[{"contract_address": "VARCHAR", "from_address": "VARCHAR",
                         "to_address": "VARCHAR", "value": "VARCHAR"}]') AS token_transfers,
       received_at AS created_at
FROM accepted_messages
WHERE COLUMNS(['hash', 'block_number', 'block_timestamp', 'from_address', 'stated_value', 'stated_gas_price',
               'gas_used', 'gas_limit', 'status']) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY received_at, message_id) = 1
