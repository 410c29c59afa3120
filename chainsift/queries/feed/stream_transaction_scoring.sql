-- uses: stream_transaction_alerts, stream_wallet_updates
SELECT alert_type, message_id, alert_time, from_address AS wallet_address, transaction_hash, score,
       NULL AS transaction_count, NULL AS total_volume
FROM stream_transaction_alerts
UNION ALL
SELECT 'wallet_update', message_id, alert_time, wallet_address, trigger_transaction, score,
       transaction_count, total_volume
FROM stream_wallet_updates
