-- Every entry of every distinct block, with its position.
SELECT block_number, to_timestamp(block_time) AS block_timestamp,
       generate_subscripts(txs, 1) - 1 AS transaction_index, unnest(txs) AS entry
FROM (SELECT DISTINCT * FROM raw_blocks)
