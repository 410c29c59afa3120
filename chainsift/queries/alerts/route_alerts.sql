-- uses: passed_alerts
SELECT feed, message_id, channel, recipient, severity
FROM passed_alerts
JOIN (SELECT DISTINCT * FROM alert_recipients WHERE recipient <> '')
  ON (channel = 'chat' AND severity <> 'LOW') OR (channel = 'email' AND severity IN ('CRITICAL', 'HIGH'))
