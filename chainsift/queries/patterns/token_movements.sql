-- Both ends of every complete token transfer.
-- uses: stored_transfers
SELECT hash, token, amount, unnest([taker, giver]) AS address, unnest([true, false]) AS is_inflow
FROM stored_transfers
WHERE token IS NOT NULL AND giver IS NOT NULL AND taker IS NOT NULL AND amount IS NOT NULL
