-- uses: accepted_messages
SELECT message_id, 'large_transaction' AS rule, hash, from_address, value::DOUBLE AS observed, 100e0 AS threshold
FROM accepted_messages WHERE value > 100
UNION ALL
SELECT message_id, 'unusual_gas', hash, from_address, gas_price / 1e9, 500e0
FROM accepted_messages WHERE gas_price > 500000000000
UNION ALL
SELECT message_id, 'high_confidence', hash, from_address, score, 0.9e0
FROM accepted_messages WHERE score > 0.9
