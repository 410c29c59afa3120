-- The amount is built up bit by bit, because unbounded integers can only be added.
WITH logs AS (
    SELECT transaction_hash, generate_subscripts(logs, 1)::INTEGER - 1 AS log_index, unnest(logs) AS log
    FROM (SELECT DISTINCT * FROM raw_receipts)
)
SELECT transaction_hash, log_index, lower(log.address) AS contract_address,
       '0x' || lower(right(log.topics[2], 40)) AS from_address, '0x' || lower(right(log.topics[3], 40)) AS to_address,
       list_reduce(string_split(unhex(lpad(log.log_data[3:], 64, '0'))::BIT::VARCHAR, '')::BIGNUM[],
                   lambda total, bit: total + total + bit)::VARCHAR AS value
FROM logs
WHERE log.address IS NOT NULL
  AND lower(log.topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
  AND regexp_full_match(lower(log.topics[2]), '0x[0-9a-f]{64}')
  AND regexp_full_match(lower(log.topics[3]), '0x[0-9a-f]{64}')
  AND regexp_full_match(lower(log.log_data), '0x[0-9a-f]{1,64}')
