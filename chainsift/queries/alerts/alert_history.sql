-- uses: passed_alerts
SELECT coalesce(texts['timestamp'], 'None') || '_' || coalesce(wallet_address, 'None') || '_' || alert_type AS alert_id,
       alert_type, severity, wallet_address, transaction_hash, payload AS alert_data, received_at AS processed_at
FROM passed_alerts
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY received_at DESC, feed DESC, message_id DESC) = 1
