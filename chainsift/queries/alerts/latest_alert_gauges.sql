-- uses: passed_alerts
SELECT 'wallet_score' AS gauge, coalesce(wallet_address, 'unknown') AS wallet_address, score AS reading, received_at
FROM passed_alerts p WHERE alert_type = 'wallet_update'
QUALIFY row_number() OVER (PARTITION BY coalesce(p.wallet_address, 'unknown')
                           ORDER BY received_at DESC, feed DESC, message_id DESC) = 1
UNION ALL
SELECT 'transaction_value', coalesce(wallet_address, 'unknown'), value::DOUBLE, received_at
FROM passed_alerts WHERE alert_type = 'transaction' AND value > 0
QUALIFY row_number() OVER (ORDER BY received_at DESC, feed DESC, message_id DESC) = 1
