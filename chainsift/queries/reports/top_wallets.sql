SELECT wallet_address, score, wallet_category, total_volume, transaction_count, success_rate, last_activity,
       CASE WHEN score >= 0.9 THEN 'Very High' WHEN score >= 0.8 THEN 'High' ELSE 'Medium' END AS confidence_level
FROM published_wallets
WHERE score >= 0.7
ORDER BY score DESC
