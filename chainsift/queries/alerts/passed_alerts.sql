-- The alerts that pass the cooldown, with their severity, their payload and their figures as messages print them.
-- uses: union_alerts, alert_severity, alert_cooldown, message_fields
SELECT u.*, severity, payload, texts, numbers,
       round(value, 4)::DECIMAL(36, 4) || ' ETH' AS shown_value,
       round(total_volume, 2)::DECIMAL(36, 2) || ' ETH' AS shown_volume,
       round(coalesce(numbers['score'], '0')::DECIMAL(38, 24), 3)::DECIMAL(36, 3)::VARCHAR AS shown_score,
       round(gas_price * 0.000000001, 1)::DECIMAL(36, 1) || ' Gwei' AS shown_gas_price,
       (round(coalesce(numbers['success_rate'], '0')::DECIMAL(38, 24), 3) * 100)::DECIMAL(36, 1) || '%' AS shown_rate,
       coalesce(numbers['transaction_count'], '0') AS shown_count
FROM union_alerts u
JOIN alert_severity USING (feed, message_id)
JOIN alert_cooldown USING (feed, message_id)
JOIN message_fields USING (feed, message_id)
WHERE passed
