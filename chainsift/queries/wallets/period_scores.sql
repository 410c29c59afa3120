-- The batch score of each sender in each period: the run of every date, and the last two whole weeks.
WITH span AS (
    SELECT date_trunc('day', min(block_timestamp)) AS first_day, date_trunc('day', max(block_timestamp)) AS last_day
    FROM blockchain_transactions
), periods(period, starts, ends) AS (
    SELECT 'run', midnight - INTERVAL 7 DAY, midnight
    FROM (SELECT unnest(generate_series(first_day + INTERVAL 1 DAY, last_day, INTERVAL 1 DAY)) AS midnight FROM span)
    UNION ALL
    SELECT 'current', last_day - INTERVAL 7 DAY, last_day - INTERVAL 1 MICROSECOND FROM span
    UNION ALL
    SELECT 'previous', last_day - INTERVAL 14 DAY, last_day - INTERVAL 7 DAY - INTERVAL 1 MICROSECOND FROM span
), sent AS (
    SELECT period, ends, t.*,
           row_number() OVER (PARTITION BY period, ends, from_address, to_address, date_trunc('hour', block_timestamp))
               AS place_in_hour
    FROM periods JOIN blockchain_transactions t ON block_timestamp BETWEEN starts AND ends
), profiles AS (
    SELECT period, ends, from_address, count(*) AS transaction_count, sum(value) AS total_volume,
           count(*) FILTER (status = 1) / count(*) AS success_rate,
           max(block_timestamp)::DATE - min(block_timestamp)::DATE AS days,
           avg(gas_price) / nullif(list(gas_price ORDER BY gas_price)[(9 * count(*) + 9) // 10], 0) AS gas_efficiency,
           count(DISTINCT to_address) + count(DISTINCT contract_address) AS counterparties,
           (0.6e0 * count(*) FILTER (gas_price > 100000000000) + 0.4e0 * count(*) FILTER (place_in_hour = 6)) / count(*)
               AS mev_score
    FROM sent GROUP BY period, ends, from_address
)
SELECT period, ends, from_address, transaction_count, total_volume, success_rate,
       0.25 * least(total_volume::DOUBLE / 10000, 1) + 0.2 * success_rate
           + 0.15 * least(transaction_count / greatest(days, 1) / 10, 1)
           + 0.15 * if(gas_efficiency IS NULL, 1, greatest(0, least(2 - gas_efficiency, 1)))
           + 0.1 * least(counterparties / 50, 1) + 0.15 * least(5 * mev_score, 1) AS score
FROM profiles
