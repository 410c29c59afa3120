-- Every token transfer of every distinct stored transaction.
-- uses: distinct_transactions
SELECT hash, block_date, transfer.contract_address AS token, transfer.from_address AS giver,
       transfer.to_address AS taker,
       CASE WHEN regexp_full_match(transfer.value, '[0-9]{1,78}') THEN transfer.value::BIGNUM END AS amount
FROM (SELECT hash, block_date, unnest(token_transfers) AS transfer FROM distinct_transactions)
