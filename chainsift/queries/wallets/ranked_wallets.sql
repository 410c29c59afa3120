-- uses: wallet_profiles, wallet_scores
SELECT from_address, row_number() OVER (ORDER BY round(score, 9) DESC, from_address) AS rank,
       score, total_volume, transaction_count, success_rate
FROM wallet_profiles JOIN wallet_scores USING (from_address)
WHERE round(score, 9) >= 0.8 AND total_volume >= 10000 AND success_rate >= 0.75 AND transaction_count >= 10
