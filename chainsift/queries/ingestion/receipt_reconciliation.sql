-- uses: block_entries
WITH landed AS (
    SELECT entry.hash AS hash, min(block_number) AS block_number
    FROM block_entries WHERE entry.hash IS NOT NULL GROUP BY ALL
), receipts AS (
    SELECT DISTINCT transaction_hash AS hash FROM raw_receipts
)
SELECT hash, 'no_receipt' AS problem, block_number FROM landed ANTI JOIN receipts USING (hash)
UNION ALL
SELECT hash, 'no_transaction', NULL FROM receipts ANTI JOIN landed USING (hash)
