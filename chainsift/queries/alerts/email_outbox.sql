-- uses: passed_alerts
WITH urgent AS (
    SELECT *, payload -> 'characteristics' AS flags FROM passed_alerts WHERE severity IN ('CRITICAL', 'HIGH')
)
SELECT feed, message_id, '[' || severity || '] Alert - ' || alert_type AS subject,
       if(alert_type = 'transaction',
          ['Transaction Hash: ' || coalesce(texts['transaction_hash'], 'None'),
           'From Address: ' || coalesce(texts['from_address'], 'None'),
           'To Address: ' || coalesce(texts['to_address'], 'None'),
           'Value: ' || shown_value,
           'Score: ' || shown_score,
           'Gas Price: ' || shown_gas_price,
           'Block Number: ' || coalesce(numbers['block_number'], 'None'),
           'Timestamp: ' || coalesce(texts['timestamp'], 'None'),
           'Large Transaction: ' || if((flags -> 'is_large_transaction') = 'true', 'True', 'False'),
           'High Gas: ' || if((flags -> 'is_high_gas') = 'true', 'True', 'False'),
           'Contract Interaction: ' || if((flags -> 'has_contract_interaction') = 'true', 'True', 'False'),
           'Token Transfers: ' || if((flags -> 'has_token_transfers') = 'true', 'True', 'False')],
          ['Wallet Address: ' || coalesce(texts['wallet_address'], 'None'),
           'Score: ' || shown_score,
           'Total Volume: ' || shown_volume,
           'Transaction Count: ' || shown_count,
           'Success Rate: ' || shown_rate,
           'Trigger Transaction: ' || coalesce(texts['trigger_transaction'], 'None')]) AS details,
       if(alert_type = 'transaction', '/tx/' || coalesce(texts['transaction_hash'], 'None'),
          '/address/' || coalesce(texts['wallet_address'], 'None')) AS link_path
FROM urgent
