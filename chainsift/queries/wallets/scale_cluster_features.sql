-- uses: wallet_profiles, wallet_mev_features
WITH features AS (
    SELECT from_address, total_volume::DOUBLE AS total_volume, avg_transaction_value, p.transaction_count,
           success_rate, avg_gas_price, unique_recipients, unique_contracts, transactions_per_day,
           recipient_diversity, contract_interaction_rate, mev_score
    FROM wallet_profiles p JOIN wallet_mev_features USING (from_address)
)
SELECT from_address,
       coalesce(COLUMNS(* EXCLUDE (from_address))
                / nullif(stddev_samp(COLUMNS(* EXCLUDE (from_address))) OVER (), 0), 0)
FROM features
