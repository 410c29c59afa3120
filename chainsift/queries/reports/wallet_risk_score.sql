-- uses: distinct_transactions, publish_production_wallets
WITH observed AS (
    SELECT from_address AS wallet_address, count(*) AS transactions, avg(if(status = 1, 0, 1)) AS failed,
           avg(if(gas_price > 100000000000, 1, 0)) AS high_gas_share,
           max(to_counterparty)::DOUBLE / nullif(sum(value), 0)::DOUBLE AS counterparty_concentration,
           max(value)::DOUBLE / nullif(sum(value), 0)::DOUBLE AS largest_transfer_share
    FROM (SELECT *, sum(value) OVER (PARTITION BY from_address, to_address) AS to_counterparty
          FROM distinct_transactions)
    GROUP BY from_address
), signs AS (
    SELECT wallet_address, coalesce(transactions, 0) AS observed_transactions,
           coalesce(failed, 1 - success_rate) AS failure_rate, high_gas_share, counterparty_concentration,
           largest_transfer_share, 1 - least(greatest(transactions, transaction_count, 0) / 100, 1) AS thin_history
    FROM publish_production_wallets LEFT JOIN observed USING (wallet_address)
)
SELECT *, (SELECT sum(sign * weight) / sum(weight)
           FROM (VALUES (failure_rate, 0.25), (high_gas_share, 0.2), (counterparty_concentration, 0.2),
                        (largest_transfer_share, 0.15), (thin_history, 0.2)) parts(sign, weight)
           WHERE sign IS NOT NULL) AS risk_score
FROM signs
