-- uses: distinct_transactions
WITH days AS (
    SELECT from_address, block_date, count(*) AS transaction_count, sum(value) AS total_volume
    FROM distinct_transactions GROUP BY ALL
)
SELECT d.from_address, d.block_date, d.transaction_count,
       coalesce(sum(earlier.transaction_count), 0)::BIGINT AS previous_week_count, d.total_volume
FROM days d LEFT JOIN days earlier
  ON earlier.from_address = d.from_address AND earlier.block_date BETWEEN d.block_date - 7 AND d.block_date - 1
WHERE d.transaction_count >= 10 AND d.block_date >= (SELECT min(block_date) + 7 FROM days)
GROUP BY ALL
HAVING 7 * d.transaction_count > 3 * previous_week_count
