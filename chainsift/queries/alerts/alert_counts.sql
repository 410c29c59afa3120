-- uses: alert_severity, alert_cooldown
SELECT alert_type, severity, count(*) FILTER (passed) AS passed_alerts,
       count(*) FILTER (NOT passed) AS suppressed_alerts
FROM alert_severity JOIN alert_cooldown USING (feed, message_id, alert_type)
GROUP BY ALL
