-- uses: distinct_transactions, ingest_blocks_to_lake
SELECT from_address, count(*) AS transaction_count, sum(value) AS total_volume,
       count(*) FILTER (status = 1) AS successful_transactions,
       count(*) FILTER (gas_price > 100000000000) AS high_gas_transactions,
       count(DISTINCT to_address) AS unique_recipients,
       min(block_timestamp) AS first_transaction, max(block_timestamp) AS last_transaction
FROM (SELECT * FROM distinct_transactions
      UNION ALL BY NAME
      SELECT * FROM ingest_blocks_to_lake ANTI JOIN distinct_transactions USING (hash))
GROUP BY from_address
