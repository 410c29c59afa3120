-- uses: distinct_transactions
SELECT hash AS victim_hash, block_number, to_address AS contract, lag(from_address) OVER pool AS attacker,
       from_address AS victim, lag(hash) OVER pool AS front_hash, lead(hash) OVER pool AS back_hash
FROM distinct_transactions
WHERE status = 1 AND transaction_index IS NOT NULL AND to_address <> '' AND length(input_data) > 10
WINDOW pool AS (PARTITION BY block_number, to_address ORDER BY transaction_index, hash)
QUALIFY attacker = lead(from_address) OVER pool AND attacker <> victim
