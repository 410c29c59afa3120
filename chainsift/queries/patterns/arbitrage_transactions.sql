-- uses: distinct_transactions
WITH trips AS (
    SELECT hash, from_address, block_number, moves[1].contract_address AS token, len(moves)::INTEGER AS hops,
           CASE WHEN regexp_full_match(moves[1].value, '[0-9]{1,78}')
                 AND regexp_full_match(moves[-1].value, '[0-9]{1,78}')
                THEN moves[-1].value::BIGNUM - moves[1].value::BIGNUM END AS gain
    FROM (SELECT *, token_transfers AS moves FROM distinct_transactions)
    WHERE status = 1 AND len(moves) >= 2 AND moves[1].from_address = from_address
      AND moves[-1].to_address = from_address
      AND moves[1].contract_address = moves[-1].contract_address
      AND len([hop FOR hop IN range(1, len(moves)) IF moves[hop].to_address = moves[hop + 1].from_address])
          = len(moves) - 1
)
SELECT * EXCLUDE (gain), gain::VARCHAR AS profit FROM trips WHERE gain > 0::BIGNUM
