WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT lower(from_address) AS address, lower(to_address) AS neighbour
    FROM blockchain_transactions WHERE status = 1 AND value > 10 AND to_address <> ''
), reached(address, hops, origin) USING KEY (address) AS (
    SELECT DISTINCT lower(address), 0, lower(address) FROM watchlist WHERE address <> ''
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(origin)
    FROM reached JOIN links USING (address)
    WHERE neighbour NOT IN (SELECT address FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
