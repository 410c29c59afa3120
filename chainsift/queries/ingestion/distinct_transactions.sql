-- The stored transactions, each hash once, with their UTC date.
SELECT DISTINCT *, block_timestamp::DATE AS block_date FROM blockchain_transactions
