SELECT hash, from_address, value,
       coalesce(lower(from_address) IN (SELECT lower(address) FROM watchlist), false) AS is_watched,
       value > 10 AS is_large,
       gas_price > 100000000000 AS is_high_gas,
       coalesce(to_address <> '' AND length(input_data) > 10, false) AS is_contract_call,
       coalesce(len(token_transfers) > 0, false) AS has_token_transfers
FROM blockchain_transactions
WHERE is_watched OR is_large OR is_high_gas OR is_contract_call OR has_token_transfers
