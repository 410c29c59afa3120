-- uses: distinct_transactions, wallet_scores, ranked_wallets
SELECT hash AS transaction_hash, block_number, block_timestamp, from_address, to_address, value, gas_price, gas_used,
       (gas_price::HUGEINT * gas_used)::DECIMAL(38, 0) * 0.000000000000000001 AS transaction_fee,
       'ethereum' AS blockchain, from_address IN (SELECT from_address FROM ranked_wallets) AS is_qualified,
       s.score AS confidence, f.category AS wallet_tier
FROM distinct_transactions
JOIN wallet_scores s USING (from_address)
LEFT JOIN wallet_features f USING (from_address)
