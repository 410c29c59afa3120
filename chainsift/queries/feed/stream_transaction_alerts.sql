-- uses: accepted_messages
SELECT message_id, 'transaction' AS alert_type, hash AS transaction_hash, from_address, to_address, value,
       stated_gas_price AS gas_price, score, block_number, received_at AS alert_time,
       struct_pack(is_large_transaction, is_high_gas, has_contract_interaction, has_token_transfers) AS characteristics
FROM accepted_messages
WHERE score >= 0.8
