SELECT from_address,
       avg_gas_price / (quantile_cont(avg_gas_price, 0.9) OVER () + 1e-6) AS gas_efficiency,
       total_volume::DOUBLE / transaction_count AS volume_per_transaction,
       unique_contracts / transaction_count AS contracts_per_transaction,
       high_gas_transactions / transaction_count AS high_gas_ratio,
       potential_sandwich_attacks / transaction_count AS sandwich_ratio,
       ln(1 + transactions_per_day) * success_rate AS activity_intensity,
       0.4 * contract_interaction_rate + 0.3 * mev_score + 0.3 * high_gas_ratio AS sophistication_score,
       total_volume::DOUBLE * success_rate AS risk_adjusted_volume,
       (unique_recipients + unique_contracts) / (transaction_count + 1) AS diversification_index
FROM wallet_features
WHERE transaction_count >= 10
