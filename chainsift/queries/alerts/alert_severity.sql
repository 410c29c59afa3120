-- uses: union_alerts
SELECT feed, message_id, alert_type,
       CASE alert_type
           WHEN 'transaction' THEN CASE WHEN value > 1000 OR score > 0.95 THEN 'CRITICAL'
                                        WHEN value > 100 OR score > 0.8 THEN 'HIGH'
                                        WHEN value > 10 OR score > 0.6 THEN 'MEDIUM'
                                        ELSE 'LOW' END
           WHEN 'wallet_update' THEN CASE WHEN score > 0.9 AND total_volume > 500 THEN 'CRITICAL'
                                          WHEN score > 0.8 AND total_volume > 100 THEN 'HIGH'
                                          ELSE 'MEDIUM' END
           ELSE 'LOW' END AS severity
FROM union_alerts
