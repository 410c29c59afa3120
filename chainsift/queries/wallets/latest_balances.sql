-- Each address's latest successful balance reading, in ETH.
SELECT lower(address) AS holder,
       if(balance_wei < 0, -1, 1)
           * regexp_replace(lpad(abs(balance_wei)::VARCHAR, 38, '0'), '(\d{18})$', '.\1')::DECIMAL(38, 18) AS balance
FROM wallet_balances
WHERE balance_wei IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(address) ORDER BY fetched_at DESC, balance_wei DESC) = 1
