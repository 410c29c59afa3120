-- uses: flatten_blocks, decode_token_transfers
WITH flagged AS (
    SELECT block_number, transaction_index, hash, value,
           from_address IN (SELECT lower(address) FROM watchlist) OR value > 10 OR gas_price > 100000000000
               OR (to_address <> '' AND length(input_data) > 10)
               OR hash IN (SELECT transaction_hash FROM decode_token_transfers) AS is_candidate
    FROM flatten_blocks
)
SELECT block_number, count(hash) AS transaction_count, count(*) FILTER (is_candidate) AS candidate_count,
       coalesce(list(struct_pack(hash, value) ORDER BY transaction_index) FILTER (is_candidate), [])[:3]
           AS first_candidates
FROM (SELECT DISTINCT block_number FROM raw_blocks) LEFT JOIN flagged USING (block_number)
GROUP BY block_number
