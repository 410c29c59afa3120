-- uses: stored_transfers
SELECT block_date,
       row_number() OVER (PARTITION BY block_date ORDER BY wallets DESC, transfers DESC, token)::INTEGER AS rank,
       token, wallets, transfers
FROM (SELECT block_date, token, count(DISTINCT taker) AS wallets, count(*) AS transfers
      FROM stored_transfers JOIN published_wallets ON wallet_address = taker
      WHERE token IS NOT NULL AND score >= 0.7
      GROUP BY ALL)
QUALIFY rank <= 10
