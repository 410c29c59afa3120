-- uses: wallet_pnl_estimate
WITH running AS (
    SELECT wallet_address, date_recorded, pnl_estimate, round(pnl_estimate, 9) > 0 AS is_profitable,
           list_reduce(list(pnl_estimate) OVER so_far, lambda total, day: total + day) AS total,
           count(*) FILTER (NOT is_profitable) OVER so_far AS setbacks
    FROM wallet_pnl_estimate
    WINDOW so_far AS (PARTITION BY wallet_address ORDER BY date_recorded)
), judged AS (
    SELECT *, count(*) FILTER (is_profitable) OVER (PARTITION BY wallet_address, setbacks) AS streak,
           greatest(max(total) OVER (PARTITION BY wallet_address ORDER BY date_recorded), 0) - total AS drawdown
    FROM running
)
SELECT wallet_address, count(*) AS active_days, count(*) FILTER (is_profitable) AS profitable_days,
       profitable_days / active_days AS win_rate, max(streak) AS longest_streak,
       arg_max(total, date_recorded) AS total_pnl, stddev_samp(pnl_estimate) AS pnl_volatility,
       max(drawdown) AS max_drawdown
FROM judged
GROUP BY wallet_address
