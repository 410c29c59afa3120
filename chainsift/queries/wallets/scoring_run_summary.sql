-- uses: ranked_wallets
SELECT setting, threshold,
       (SELECT count(DISTINCT from_address) FROM blockchain_transactions) AS total_wallets,
       count(from_address) AS qualified_wallets,
       coalesce(count(from_address) / (SELECT nullif(count(DISTINCT from_address), 0) FROM blockchain_transactions), 0)
           AS qualified_rate
FROM (VALUES ('default', 0.8e0), ('production', 0.85e0)) settings(setting, threshold)
LEFT JOIN ranked_wallets ON round(score, 9) >= threshold
GROUP BY setting, threshold
