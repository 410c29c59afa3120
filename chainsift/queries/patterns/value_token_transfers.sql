-- uses: distinct_transactions, usable_quotes
WITH transfers AS (
    SELECT hash, transfer_index, block_timestamp, moved.contract_address AS token, moved.from_address,
           moved.to_address, moved.value
    FROM (SELECT hash, block_timestamp, generate_subscripts(token_transfers, 1)::INTEGER - 1 AS transfer_index,
                 unnest(token_transfers) AS moved
          FROM distinct_transactions)
    WHERE moved.contract_address || moved.from_address || moved.to_address IS NOT NULL
      AND regexp_full_match(moved.value, '[0-9]{1,78}')
), priced AS (
    SELECT transfers.*, quoted_at, (value || 'e-' || decimals)::DOUBLE * price_eth AS worth
    FROM transfers ASOF LEFT JOIN usable_quotes ON quoted_token = lower(token) AND quoted_at <= block_timestamp
)
SELECT * EXCLUDE (worth), CASE WHEN worth < 1e18 THEN worth END AS value_eth FROM priced
