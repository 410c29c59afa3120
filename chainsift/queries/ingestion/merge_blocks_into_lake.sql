-- uses: ingest_blocks_to_lake, distinct_transactions
SELECT * EXCLUDE (preference)
FROM (SELECT * EXCLUDE (has_receipt), if(has_receipt, 1, 3) AS preference FROM ingest_blocks_to_lake
      UNION ALL BY NAME
      SELECT *, 2 AS preference FROM distinct_transactions)
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY preference) = 1
