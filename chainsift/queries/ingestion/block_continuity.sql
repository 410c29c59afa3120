WITH steps AS (
    SELECT block_number, lag(block_number) OVER chain AS previous_block,
           block_number - previous_block - 1 AS missing_blocks, block_time - lag(block_time) OVER chain AS gap_seconds
    FROM (SELECT DISTINCT block_number, block_time FROM raw_blocks)
    WINDOW chain AS (ORDER BY block_number)
)
SELECT *, if(missing_blocks > 0, 'missing_blocks', 'slow_block') AS problem
FROM steps WHERE missing_blocks > 0 OR gap_seconds > 300
