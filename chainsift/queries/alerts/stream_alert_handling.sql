-- uses: passed_alerts, route_alerts
SELECT feed, message_id, received_at, alert_type, wallet_address, p.severity,
       count(*) FILTER (channel = 'chat') AS chat_deliveries, count(*) FILTER (channel = 'email') AS email_deliveries
FROM passed_alerts p LEFT JOIN route_alerts USING (feed, message_id)
GROUP BY ALL
