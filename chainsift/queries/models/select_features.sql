-- uses: label_wallets, engineer_features
WITH wide AS (
    SELECT label, coalesce(COLUMNS(* EXCLUDE (from_address, label, category))::DOUBLE, 0)
    FROM label_wallets JOIN wallet_features USING (from_address) JOIN engineer_features USING (from_address)
), centred AS (
    SELECT feature, label, x, avg(x) OVER (PARTITION BY feature) AS mean,
           avg(x) OVER (PARTITION BY feature, label) AS class_mean
    FROM wide UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (label))))
), statistics AS (
    SELECT feature, sum((class_mean - mean) ^ 2) / (sum((x - class_mean) ^ 2) / (count(*) - 2)) AS f_value
    FROM centred GROUP BY feature HAVING min(x) < max(x) AND min(label) < max(label) AND count(*) >= 3
)
SELECT feature, f_value,
       row_number() OVER (ORDER BY printf('%.8e', f_value)::DOUBLE DESC NULLS LAST, place)::INTEGER AS rank,
       rank <= 15 AS is_selected
FROM unnest(['total_volume', 'avg_transaction_value', 'transaction_count', 'success_rate', 'avg_gas_price',
             'unique_recipients', 'unique_contracts', 'transactions_per_day', 'recipient_diversity',
             'contract_interaction_rate', 'mev_score', 'high_gas_transactions', 'potential_sandwich_attacks', 'score',
             'gas_efficiency', 'volume_per_transaction', 'contracts_per_transaction', 'high_gas_ratio',
             'sandwich_ratio', 'activity_intensity', 'sophistication_score', 'risk_adjusted_volume',
             'diversification_index']) WITH ORDINALITY candidates(feature, place)
LEFT JOIN statistics USING (feature)
