-- uses: distinct_transactions
WITH sent AS (
    SELECT *, row_number() OVER (PARTITION BY from_address, to_address, date_trunc('hour', block_timestamp))
           AS place_in_hour
    FROM distinct_transactions
)
SELECT from_address AS wallet_address, block_date AS date_recorded, sum(value) AS daily_volume,
       count(*) AS daily_transactions, count(*) FILTER (status = 1) / count(*) AS daily_success_rate,
       sum(gas_price::HUGEINT * gas_used)::DECIMAL(38, 0) * 0.000000000000000001 AS daily_gas_spent,
       count(*) FILTER (place_in_hour = 6) AS daily_mev_opportunities
FROM sent
GROUP BY ALL
