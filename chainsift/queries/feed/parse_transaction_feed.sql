-- uses: message_fields, accepted_messages
SELECT message_id,
       CASE WHEN message_id NOT IN (SELECT message_id FROM message_fields WHERE feed = 'transactions') THEN 'not_object'
            WHEN score IS NULL THEN 'bad_number' END AS reject_reason,
       hash, block_number, block_timestamp, from_address, to_address, value, gas_price, gas_used, status
FROM transaction_feed LEFT JOIN accepted_messages USING (message_id)
