-- uses: transactions_with_receipts
SELECT *, block_timestamp::DATE AS block_date
FROM transactions_with_receipts
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY block_number, transaction_index) = 1
