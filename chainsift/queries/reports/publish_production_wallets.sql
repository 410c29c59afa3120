-- uses: wallet_profiles, wallet_scores
WITH merged AS (
    SELECT from_address AS wallet_address, s.score, coalesce(f.category, old.wallet_category) AS wallet_category,
           p.total_volume, p.transaction_count, p.success_rate, s.mev_score_normalized AS mev_activity_score,
           p.contract_interaction_rate AS defi_interaction_score,
           coalesce(old.first_detected, max(p.last_transaction) OVER ()) AS first_detected,
           p.last_transaction AS last_activity, max(p.last_transaction) OVER () AS last_updated
    FROM wallet_profiles p
    JOIN wallet_scores s USING (from_address)
    LEFT JOIN wallet_features f USING (from_address)
    LEFT JOIN published_wallets old ON old.wallet_address = from_address
    UNION ALL BY NAME
    SELECT * FROM published_wallets ANTI JOIN wallet_profiles ON wallet_address = from_address
)
SELECT * EXCLUDE (first_detected, last_activity, last_updated),
       CASE WHEN round(score, 9) >= 0.9 THEN 'Very High' WHEN round(score, 9) >= 0.8 THEN 'High'
            WHEN round(score, 9) >= 0.7 THEN 'Medium' ELSE 'Low' END AS confidence_level,
       first_detected, last_activity, last_updated
FROM merged
