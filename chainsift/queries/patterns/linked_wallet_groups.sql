-- Every address hands the smallest address that it knows of to its neighbours, until none learns a smaller one.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([from_address, to_address]) AS address, unnest([to_address, from_address]) AS neighbour
    FROM blockchain_transactions
    WHERE status = 1 AND value > 100 AND to_address NOT IN ('', from_address) AND coalesce(input_data, '') IN ('', '0x')
), members(address, group_id) USING KEY (address) AS (
    SELECT DISTINCT address, address FROM links
    UNION ALL
    SELECT neighbour, min(teller.group_id)
    FROM members teller
    JOIN links USING (address)
    JOIN recurring.members learner ON learner.address = neighbour AND teller.group_id < learner.group_id
    GROUP BY neighbour
)
SELECT address, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM members
