-- uses: scored_transactions
SELECT hash AS transaction_hash, block_number, block_timestamp, from_address, to_address, value, gas_price, score,
       CASE WHEN value > 1000 OR score = 1 THEN 'CRITICAL' WHEN value > 100 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
       struct_pack(is_large_transaction, is_high_gas, has_contract_interaction, has_token_transfers) AS characteristics
FROM scored_transactions
WHERE score >= 0.8
