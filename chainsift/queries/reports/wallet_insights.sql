-- uses: wallet_profiles, wallet_scores, latest_balances
SELECT from_address AS wallet_address, 'ethereum' AS blockchain, p.total_volume, p.avg_gas_price,
       p.transactions_per_day AS transaction_frequency, p.success_rate, p.unique_contracts,
       p.activity_days AS wallet_age_days, s.score AS confidence_score, coalesce(f.category, 'retail') AS tier,
       coalesce(b.balance, 0) AS balance, coalesce(b.balance, 0) >= 1000 AS is_whale
FROM wallet_profiles p
JOIN wallet_scores s USING (from_address)
LEFT JOIN wallet_features f USING (from_address)
LEFT JOIN latest_balances b ON holder = lower(from_address)
