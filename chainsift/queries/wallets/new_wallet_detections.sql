-- uses: ranked_wallets
SELECT r.from_address, if(p.wallet_address IS NULL, 'new', 'promoted') AS reason, r.score, p.score AS previous_score,
       r.total_volume, r.transaction_count
FROM ranked_wallets r LEFT JOIN published_wallets p ON p.wallet_address = r.from_address
WHERE p.wallet_address IS NULL OR p.score < 0.8
