-- uses: passed_alerts
SELECT feed, message_id,
       CASE severity WHEN 'CRITICAL' THEN '#FF0000' WHEN 'HIGH' THEN '#FF8000' ELSE '#FFFF00' END AS color,
       if(alert_type = 'transaction', 'Transaction Alert', 'Wallet Update') || ' (' || severity || ')' AS title,
       if(alert_type = 'transaction',
          [{'title': 'Transaction Hash', 'value': '`' || coalesce(texts['transaction_hash'], 'N/A') || '`'},
           {'title': 'Value', 'value': shown_value},
           {'title': 'From Address', 'value': '`' || coalesce(texts['from_address'], 'N/A') || '`'},
           {'title': 'Score', 'value': shown_score},
           {'title': 'Gas Price', 'value': shown_gas_price}],
          [{'title': 'Wallet Address', 'value': '`' || coalesce(texts['wallet_address'], 'N/A') || '`'},
           {'title': 'Score', 'value': shown_score},
           {'title': 'Total Volume', 'value': shown_volume},
           {'title': 'Transaction Count', 'value': shown_count},
           {'title': 'Success Rate', 'value': shown_rate}]) AS fields,
       floor(epoch(received_at))::BIGINT AS ts
FROM passed_alerts
WHERE severity <> 'LOW'
