-- uses: accepted_messages
SELECT message_id, lower(m.from_address) AS wallet_address,
       coalesce(lower(m.from_address) IN (SELECT lower(address) FROM watchlist), false) AS is_watched,
       p.score AS wallet_score, p.wallet_category, m.hash, m.to_address, m.value
FROM accepted_messages m LEFT JOIN published_wallets p ON p.wallet_address = lower(m.from_address)
WHERE m.from_address <> '' AND (is_watched OR p.score >= 0.7)
