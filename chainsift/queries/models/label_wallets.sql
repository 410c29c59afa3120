SELECT from_address,
       if(total_volume >= 10000 AND success_rate >= 0.75 AND score >= 0.7
          AND (category IN ('whale', 'mev_bot', 'institutional') OR mev_score > 0.3 OR avg_gas_price > 5e10
               OR contract_interaction_rate > 0.5), 1, 0) AS label
FROM wallet_features
WHERE transaction_count >= 10
