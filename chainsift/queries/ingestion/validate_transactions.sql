WITH hashes AS (
    SELECT hash, block_number, block_timestamp, gas_price, value, count(*) AS row_count
    FROM blockchain_transactions GROUP BY ALL
), blocks AS (
    SELECT block_number + 1 AS block_number, max(block_timestamp) AS previous_time
    FROM blockchain_transactions GROUP BY ALL
), checked AS (
    SELECT hash,
           unnest([CASE WHEN gas_price > 1000000000000 THEN 'gas_price_too_high' END,
                   CASE WHEN value < 0.001 THEN 'value_too_low' END,
                   CASE WHEN block_timestamp > previous_time + INTERVAL 300 SECOND THEN 'block_time_gap' END,
                   CASE WHEN row_count > 1 THEN 'repeated_hash' END]) AS rule,
           block_number, row_count
    FROM hashes LEFT JOIN blocks USING (block_number)
)
SELECT * FROM checked WHERE rule IS NOT NULL
