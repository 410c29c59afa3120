-- Each stored transaction once, with its four flags and its score.
-- uses: distinct_transactions
SELECT *, value > 10 AS is_large_transaction, gas_price > 100000000000 AS is_high_gas,
       coalesce(input_data, '') <> '' AS has_contract_interaction,
       coalesce(len(token_transfers), 0) > 0 AS has_token_transfers,
       (if(is_large_transaction, 3, 0) + if(is_high_gas, 2, 0) + if(has_contract_interaction, 3, 0)
        + if(has_token_transfers, 2, 0)) / 10 AS score
FROM distinct_transactions
