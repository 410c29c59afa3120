-- uses: accepted_messages
SELECT message_id, hash, from_address, is_large_transaction, is_high_gas, has_contract_interaction,
       has_token_transfers, score
FROM accepted_messages
