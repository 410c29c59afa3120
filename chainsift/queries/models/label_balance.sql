-- uses: label_wallets
SELECT count(*) AS wallets, count(*) FILTER (label = 1) AS positives, avg(label) AS positive_rate,
       coalesce(avg(label) < 0.01, false) AS is_too_low
FROM label_wallets
