-- uses: transactions_with_receipts
SELECT * EXCLUDE (has_receipt) FROM transactions_with_receipts
