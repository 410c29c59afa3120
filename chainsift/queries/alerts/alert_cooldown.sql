-- Steps through each group's alerts one by one.
-- uses: union_alerts
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT feed, message_id, received_at, alert_type, wallet_address,
           row_number() OVER (PARTITION BY alert_type, wallet_address ORDER BY received_at, feed, message_id) AS place
    FROM union_alerts
), verdicts AS (
    SELECT *, true AS passed, received_at AS last_passed_at FROM queue WHERE place = 1
    UNION ALL
    SELECT q.*, q.received_at >= v.last_passed_at + INTERVAL 1 HOUR,
           if(q.received_at >= v.last_passed_at + INTERVAL 1 HOUR, q.received_at, v.last_passed_at)
    FROM verdicts v JOIN queue q
      ON q.alert_type = v.alert_type AND q.wallet_address IS NOT DISTINCT FROM v.wallet_address
     AND q.place = v.place + 1
)
SELECT * EXCLUDE (place) FROM verdicts
