-- uses: backfill_daily_scores, alerted_transactions, wallet_risk_score, wallet_daily_performance, wallet_pnl_estimate
WITH run AS (
    SELECT max(block_timestamp) AS run_time FROM blockchain_transactions
), stored(table_name, figure, earliest, latest) AS (
    SELECT 'profiles', score, run_time, run_time FROM backfill_daily_scores JOIN run ON run_date = run_time::DATE
    UNION ALL
    SELECT 'ranked', score, run_time, run_time
    FROM backfill_daily_scores JOIN run ON run_date = run_time::DATE WHERE rank IS NOT NULL
    UNION ALL
    SELECT 'transactions', score, (FROM run), (FROM run) FROM alerted_transactions
    UNION ALL
    SELECT 'wallets', risk_score, least(first_detected, last_updated), greatest(first_detected, last_updated)
    FROM publish_production_wallets JOIN wallet_risk_score USING (wallet_address)
    UNION ALL
    SELECT 'performance', pnl_estimate, NULL, NULL
    FROM wallet_daily_performance LEFT JOIN wallet_pnl_estimate USING (wallet_address, date_recorded)
)
SELECT table_name, count(stored.table_name) AS row_count, coalesce(sum(figure), 0) AS control_total,
       min(earliest) AS earliest_stamp, max(latest) AS latest_stamp
FROM (SELECT unnest(['profiles', 'ranked', 'transactions', 'wallets', 'performance']) AS table_name)
LEFT JOIN stored USING (table_name)
GROUP BY ALL
