-- uses: wallet_profiles, wallet_gas_efficiency, wallet_mev_features
SELECT from_address,
       least(total_volume::DOUBLE / 10000, 1) AS volume_score,
       success_rate AS success_score,
       least(transactions_per_day / 10, 1) AS activity_score,
       if(gas_efficiency IS NULL, 1, greatest(0, least(2 - gas_efficiency, 1))) AS gas_efficiency_score,
       least((unique_recipients + unique_contracts) / 50, 1) AS diversification_score,
       least(5 * mev_score, 1) AS mev_score_normalized,
       0.25 * volume_score + 0.2 * success_score + 0.15 * activity_score + 0.15 * gas_efficiency_score
           + 0.1 * diversification_score + 0.15 * mev_score_normalized AS score
FROM wallet_profiles
JOIN wallet_gas_efficiency USING (from_address)
JOIN wallet_mev_features USING (from_address)
