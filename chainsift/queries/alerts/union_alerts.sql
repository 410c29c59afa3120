-- uses: message_fields
SELECT feed, message_id, received_at,
       coalesce(nullif(texts['alert_type'], ''), nullif(texts['type'], ''), 'unknown') AS alert_type,
       coalesce(nullif(texts['wallet_address'], ''), nullif(texts['from_address'], '')) AS wallet_address,
       coalesce(texts['transaction_hash'], texts['trigger_transaction']) AS transaction_hash,
       coalesce(numbers['value'], '0')::DECIMAL(36, 18) AS value,
       coalesce(numbers['total_volume'], '0')::DECIMAL(36, 18) AS total_volume,
       coalesce(numbers['gas_price'], '0')::BIGINT AS gas_price,
       coalesce(numbers['score'], '0')::DOUBLE AS score
FROM message_fields
WHERE feed <> 'transactions'
