-- uses: ingest_blocks_to_lake
WITH RECURSIVE raised AS MATERIALIZED (
    SELECT *, (if(value > 10, 3, 0) + if(gas_price > 100000000000, 2, 0) + if(input_data <> '', 3, 0)
               + if(len(token_transfers) > 0, 2, 0)) / 10 AS score
    FROM ingest_blocks_to_lake WHERE score >= 0.8
), passes(from_address, block_timestamp) AS (
    SELECT from_address, min(block_timestamp) FROM raised GROUP BY ALL
    UNION ALL
    SELECT p.from_address, min(r.block_timestamp)
    FROM passes p JOIN raised r
      ON r.from_address = p.from_address AND r.block_timestamp >= p.block_timestamp + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT hash, block_number, block_timestamp, from_address, value, score,
       CASE WHEN value > 1000 OR score = 1 THEN 'CRITICAL' WHEN value > 100 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM raised JOIN passes USING (from_address, block_timestamp)
QUALIFY row_number() OVER (PARTITION BY from_address, block_timestamp ORDER BY block_number, transaction_index) = 1
