-- Every usable block entry with what its receipt adds.
-- uses: flatten_blocks, decode_token_transfers
WITH transfers AS (
    SELECT transaction_hash,
           list(struct_pack(contract_address, from_address, to_address, value) ORDER BY log_index) AS token_transfers
    FROM decode_token_transfers GROUP BY ALL
)
SELECT f.*, coalesce(r.gas_used, 0) AS gas_used, coalesce(r.status, 1) AS status,
       lower(r.contract_address) AS contract_address, coalesce(t.token_transfers, []) AS token_transfers,
       r.transaction_hash IS NOT NULL AS has_receipt
FROM flatten_blocks f
LEFT JOIN (SELECT DISTINCT * EXCLUDE (logs) FROM raw_receipts) r ON r.transaction_hash = f.hash
LEFT JOIN transfers t ON t.transaction_hash = f.hash
