"""Tests for token flows, MEV detection, wallet graphs and exposure."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from chainsift import schemas
from chainsift.operators import exposure, graph, mev, tokens, valuation
from chainsift.operators.blocks import TRANSFER_TOPIC
from chainsift.operators.rows import create_literal_df
from tests.builders import (
    ETH,
    GWEI,
    BASE_TIME,
    time_at,
    make_published_wallet,
    table,
    make_transaction,
    transactions,
    make_transfer,
    make_transfer_log,
    make_watchlist_df,
)
from tests.support import collect_by_key, collect_sorted_tuples

MAX_TOKEN_AMOUNT = 10**78 - 1


def test_net_flows_are_exact_and_skip_invalid_transfers(spark):
    invalid_transfers = [
        None,
        make_transfer(None, "0xb", 1),
        make_transfer("0xa", "0xb", 1, token=None),
    ]
    invalid_transfers += [
        make_transfer("0xa", "0xb", amount) for amount in (None, "", "-1", "1" * 79)
    ]
    valid_transfers = [
        make_transfer("0xa", "0xb", MAX_TOKEN_AMOUNT),
        make_transfer("0xa", "0xb", MAX_TOKEN_AMOUNT),
        make_transfer("0xb", "0xa", "007"),
    ]
    tx = make_transaction(
        status=0,
        token_transfers=[
            *valid_transfers,
            make_transfer("0xc", "0xc", 5),
            *invalid_transfers,
        ],
    )
    flows_df = tokens.compute_net_flows(
        tokens.extract_token_movements(
            transactions(spark, tx, tx, make_transaction(token_transfers=None))
        )
    )
    assert collect_sorted_tuples(flows_df) == [
        (
            "0xt",
            "0xa",
            1,
            2,
            "7",
            str(2 * MAX_TOKEN_AMOUNT),
            str(7 - 2 * MAX_TOKEN_AMOUNT),
        ),
        (
            "0xt",
            "0xb",
            2,
            1,
            str(2 * MAX_TOKEN_AMOUNT),
            "7",
            str(2 * MAX_TOKEN_AMOUNT - 7),
        ),
        ("0xt", "0xc", 1, 1, "5", "5", "0"),
    ]


def test_top_tokens_rank_by_wallets_then_transfers_then_name(spark, at_any_size):
    recipients_by_token = {
        "two wallets": ["0xa", "0xb"],
        "thrice": ["0xa"] * 3,
        "b": ["0xa"],
        "a": ["0xb", "0xlow"],
        "no": ["0xlow"],
    }
    tx = make_transaction(
        token_transfers=[
            make_transfer(None, recipient, None, token)
            for token, recipients in recipients_by_token.items()
            for recipient in recipients
        ]
    )
    wallets = [
        make_published_wallet("0xa", 0.7),
        make_published_wallet("0xb", 0.9),
        make_published_wallet("0xlow", 0.69),
    ]
    ranked_df = tokens.top_wallet_tokens(
        transactions(spark, tx, tx), table(spark, schemas.PUBLISHED_WALLETS, wallets), 3
    )
    assert collect_sorted_tuples(ranked_df.drop("block_date")) == [
        (1, "two wallets", 2, 2),
        (2, "thrice", 1, 3),
        (3, "a", 1, 1),
    ]


def test_detects_overlapping_sandwiches_and_ignores_unrelated_transactions(
    spark, at_any_size
):
    def make_call(index, sender, **overrides):
        defaults = {
            "hash": f"0x{index}",
            "block_number": 1,
            "transaction_index": index,
            "input_data": "0x123456789",
        }
        return make_transaction(sender, **defaults | overrides)

    calls = [
        make_call(0, "bot"),
        make_call(4, "user"),
        make_call(5, "bot"),
        make_call(6, "user"),
        make_call(7, "user"),
        make_call(8, "user"),
    ]
    ignored_calls = [
        make_call(1, "x", status=0),
        make_call(2, "x", input_data="0x12345678"),
        make_call(3, "x", to_address="0xelse"),
    ]
    sandwiches_df = mev.detect_sandwich_attacks(
        transactions(spark, *calls, *calls, *ignored_calls, make_call(None, "user"))
    )
    assert collect_sorted_tuples(
        sandwiches_df, "front_hash", "victim_hash", "back_hash", "attacker", "victim"
    ) == [
        ("0x0", "0x4", "0x5", "bot", "user"),
        ("0x4", "0x5", "0x6", "user", "bot"),
    ]


def test_arbitrage_requires_complete_profitable_cycle(spark):
    first_hop = make_transfer("0xa", "0xp", 9)
    middle_hop = make_transfer("0xp", "0xq", None, "0xu")
    last_hop = make_transfer("0xq", "0xa", MAX_TOKEN_AMOUNT)
    transfers_by_case = {
        "good": [first_hop, middle_hop, last_hop],
        "broken": [first_hop, last_hop],
        "null hop": [first_hop, None, last_hop],
        "null party": [
            first_hop | {"to_address": None},
            last_hop | {"from_address": None},
        ],
        "other token": [first_hop, middle_hop, last_hop | {"contract_address": "0xu"}],
        "even": [first_hop, middle_hop, last_hop | {"value": "009"}],
        "elsewhere": [first_hop, middle_hop, last_hop | {"to_address": "0xA"}],
        "no number": [first_hop, middle_hop, last_hop | {"value": "1e9"}],
        "short": [make_transfer("0xa", "0xa", 1)],
        "empty": [],
    }
    txs = [
        make_transaction(hash=name, token_transfers=transfers)
        for name, transfers in transfers_by_case.items()
    ]
    failed_tx = make_transaction(status=0, token_transfers=transfers_by_case["good"])
    arbitrage_df = mev.detect_arbitrage(transactions(spark, *txs, *txs, failed_tx))
    assert collect_sorted_tuples(arbitrage_df, "hash", "token", "hops", "profit") == [
        ("good", "0xt", 3, str(MAX_TOKEN_AMOUNT - 9))
    ]


def make_token_prices_df(spark, *records: tuple):
    return create_literal_df(spark, records, schemas.TOKEN_PRICES)


def test_transfer_value_uses_latest_valid_price_as_of_transfer_time(spark, at_any_size):
    prices_df = make_token_prices_df(
        spark,
        *(("0xT", time_at(hours=12), price, 2) for price in (1.0, 2.0, math.nan)),
        *(
            ("0xt", time_at(days=2), price, decimals)
            for price, decimals in [(-1.0, 2), (None, 2), (5.0, None), (math.inf, 2)]
        ),
        ("0xt", time_at(days=9), 3.0, 1),
        (None, BASE_TIME, 9.0, 0),
    )
    timestamps = [
        time_at(hours=11),
        time_at(hours=12),
        time_at(days=5),
        time_at(days=9, microseconds=-1),
        time_at(days=9),
        time_at(days=900),
    ]
    transfers = [
        None,
        make_transfer("0xa", "0xb", 150),
        make_transfer("0xa", "0xb", MAX_TOKEN_AMOUNT),
    ]
    txs = [
        make_transaction(block_timestamp=timestamp, token_transfers=transfers)
        for timestamp in timestamps
    ]
    values_df = valuation.compute_transfer_values(
        transactions(spark, *txs, *txs), prices_df
    )
    assert collect_by_key(
        values_df.filter("transfer_index = 1"), "block_timestamp", "value_eth"
    ) == dict(zip(timestamps, [None, 3, 3, 3, 45, 45]))
    assert (
        collect_sorted_tuples(values_df.filter("transfer_index <> 1"), "value_eth")
        == [(None,)] * 6
    )


def test_detects_liquidations_by_configured_method_selector_or_event_topic(spark):
    bot, pool = ("0x" + digit * 40 for digit in "ab")

    def make_token_log(token, sender, recipient, amount):
        address_topics = [
            "0x" + address[2:].zfill(64) for address in (sender, recipient)
        ]
        return make_transfer_log(
            amount, address=token, topics=[TRANSFER_TOPIC, *address_topics]
        )

    def make_call(to_address, input_data, *logs, status=1):
        receipt_fields = {"gas_price": 10**6 * GWEI, "gas_used": 100, "status": status}
        return make_transaction(
            bot,
            to_address=to_address,
            input_data=input_data,
            logs=list(logs),
            **receipt_fields,
        )

    def make_liquidation_log(market, borrower):
        return make_transfer_log(address=market, topics=["0xEVENT", borrower])

    swap_logs = make_token_log("debt", bot, pool, 100), make_token_log(
        "collateral", pool, bot, 7
    )
    txs = [
        make_call(
            "0xmarket",
            "0x1234ABCD00",
            *swap_logs,
            make_token_log("unquoted", pool, bot, 1),
            make_token_log("debt", bot, bot, 999),
        ),
        make_call(
            "0xhelper",
            None,
            None,
            *(
                make_liquidation_log("0xMARKET", borrower)
                for borrower in ("0x1", "0x1", "0x2")
            ),
            *swap_logs,
        ),
        make_call("0xmarket", "0x1234abcd", *swap_logs, status=0),
        make_call("0xmarket", "0xdeadbeef", *swap_logs),
        make_call(
            "0xother", "0x1234abcd", make_liquidation_log("0xother", "0x3"), *swap_logs
        ),
    ]
    markets = [("0xMarket", "0x1234abcd", "0xevent")] * 2 + [
        ("0xother", None, None),
        (None, "0xdeadbeef", "0xevent"),
    ]
    liquidators_df = mev.liquidators(
        table(spark, schemas.LENDING_TRANSACTIONS, txs * 2),
        create_literal_df(spark, markets, schemas.LENDING_MARKETS),
        make_token_prices_df(
            spark, ("debt", BASE_TIME, 1.0, 1), ("collateral", BASE_TIME, 2.0, 0)
        ),
    )
    assert collect_sorted_tuples(liquidators_df) == [
        (bot, 3, 1, 4, 2, 28.0, 20.0, 1, Decimal("0.3"), 7.7)
    ]


def test_transaction_shared_by_two_sandwiches_is_counted_once(spark):
    def make_call(sender, index, *transfers):
        call_fields = {
            "block_number": 1,
            "transaction_index": index,
            "to_address": "0xpool",
            "input_data": "0x123456789",
        }
        return make_transaction(
            sender,
            1,
            token_transfers=list(transfers),
            gas_price=10**6 * GWEI,
            gas_used=100,
            **call_fields,
        )

    buy_transfer = make_transfer("0xbot", "0xpool", 10)
    sell_transfer = make_transfer("0xpool", "0xbot", 12)
    txs = [
        make_call("0xbot", 0, buy_transfer),
        make_call("0xv", 1),
        make_call("0xbot", 2, sell_transfer, buy_transfer),
        make_call("0xw", 3),
        make_call("0xbot", 4),
    ]
    empty_liquidators_df = table(spark, schemas.LIQUIDATORS, [])
    earnings_df = mev.earnings(
        transactions(spark, *txs, *txs),
        empty_liquidators_df,
        make_token_prices_df(spark, ("0xt", BASE_TIME, 1.0, 0)),
    )
    assert collect_sorted_tuples(earnings_df) == [
        ("0xbot", "sandwich", 2, 12.0, 23.0, 0, Decimal("0.3"), -11.3)
    ]


def test_streaks_skip_inactive_days_and_drawdowns_start_from_zero(spark):
    pnl_by_wallet = {
        "mixed": [5.0, -2.0, 1.0, -3.0],
        "loser": [-1.0],
        "steady": [1.0, 1e-10, 2.0, 3.0],
    }
    pnl_rows = [
        (wallet, time_at(days=3 * i).date(), pnl)
        for wallet, pnl_values in pnl_by_wallet.items()
        for i, pnl in enumerate(pnl_values)
    ]
    consistency_df = exposure.profit_consistency(
        create_literal_df(
            spark,
            pnl_rows,
            "wallet_address string, date_recorded date, pnl_estimate double",
        )
    )
    assert collect_sorted_tuples(
        consistency_df, "wallet_address", "win_rate", "longest_streak", "max_drawdown"
    ) == [
        ("loser", 0.0, 0, 1.0),
        ("mixed", 0.5, 1, 4.0),
        ("steady", 0.75, 2, 0.0),
    ]


def generate_graph_edges(seed: int, chain_length: int) -> list[tuple[str, str]]:
    """Generate a long chain, a star, a cycle, a self-loop and random edges, using random addresses as nodes."""
    rng = random.Random(seed)
    addresses = [
        f"0x{number:04x}" for number in rng.sample(range(2**16), chain_length + 150)
    ]
    chain, (hub, *spokes), cycle, random_nodes = (
        addresses[150:],
        addresses[:40],
        addresses[40:50],
        addresses[50:150],
    )
    return [
        *zip(chain, chain[1:]),
        *((hub, spoke) for spoke in spokes),
        (chain[-1], hub),
        (chain[3], chain[chain_length // 2]),
        (spokes[0], random_nodes[0]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (random_nodes[1], random_nodes[1]),
        *((rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(110)),
    ]


def search(edges, sources):
    adjacency = defaultdict(list)
    for address, neighbour in edges:
        adjacency[address].append(neighbour)
    visited = {}
    frontier = sorted((0, source, source) for source in sources)
    while frontier:
        next_frontier = []
        for hops, origin, address in frontier:
            if address not in visited:
                visited[address] = hops, origin
                next_frontier += [
                    (hops + 1, origin, neighbour) for neighbour in adjacency[address]
                ]
        frontier = sorted(next_frontier)
    return visited


def test_reachability_picks_nearest_source_and_breaks_ties_by_address(
    spark, at_any_size
):
    edges = generate_graph_edges(seed=3, chain_length=20)
    sources = [edges[0][0], edges[5][0], edges[-1][0], edges[-2][0], "0xidle"]
    reachable_df = graph.find_reachable_addresses(
        create_literal_df(spark, edges, "address string, neighbour string"),
        make_watchlist_df(spark, *sources),
    )
    assert {
        address: (hops, origin)
        for address, hops, origin in collect_sorted_tuples(reachable_df)
    } == search(edges, sources)


def test_reachability_handles_paths_with_thousands_of_hops(spark):
    edges = generate_graph_edges(seed=5, chain_length=3_000)
    chain = [address for address, _ in edges[:2_999]]
    # Add a back edge, a shortcut that saves one hop, and a second source whose chain joins at an equal hop count.
    second_chain = [f"0x {i}" for i in range(104)]
    edges += [
        (chain[900], chain[40]),
        (chain[2_000], "0xdetour"),
        ("0xdetour", chain[2_003]),
    ]
    edges += zip(second_chain, [*second_chain[1:], chain[1_600]])
    sources = [chain[0], second_chain[0]]
    reachable_df = graph.find_reachable_addresses(
        create_literal_df(spark, edges, "address string, neighbour string"),
        make_watchlist_df(spark, *sources),
    )
    assert {
        address: (hops, origin)
        for address, hops, origin in collect_sorted_tuples(reachable_df)
    } == search(edges, sources)


def test_connected_components_span_paths_of_any_length(spark, at_any_size):
    edges = generate_graph_edges(seed=4, chain_length=300)
    undirected_edges = [
        edge for pair in edges if pair[0] != pair[1] for edge in (pair, pair[::-1])
    ]
    expected = {}
    for address, _ in sorted(undirected_edges):
        if address not in expected:
            expected |= dict.fromkeys(search(undirected_edges, [address]), address)
    components_df = graph.find_connected_components(
        create_literal_df(spark, edges, "address string, neighbour string")
    )
    assert collect_by_key(components_df, "address", "group_id") == expected


def test_graph_edges_require_successful_transfers_above_threshold(spark):
    transactions_df = transactions(
        spark,
        make_transaction("0xA", 11, to_address="0xB", input_data="0x1234"),
        make_transaction("0xb", 101, to_address="0xc", input_data=None),
        make_transaction("0xc", 10, to_address="0xsmall"),
        make_transaction("0xc", 500, to_address="0xfailed", status=0),
        make_transaction("0xc", 500, to_address=""),
        make_transaction("0xz", 100, to_address="0xa"),
    )
    trace_df = graph.trace_funds(
        transactions_df, make_watchlist_df(spark, "0XA", "0xa", "", None)
    )
    assert collect_sorted_tuples(trace_df) == [
        ("0xa", 0, "0xa"),
        ("0xb", 1, "0xa"),
        ("0xc", 2, "0xa"),
    ]
    assert collect_sorted_tuples(graph.find_linked_groups(transactions_df)) == [
        ("0xb", "0xb", 2),
        ("0xc", "0xb", 2),
    ]


def test_daily_pnl_is_inflow_minus_outflow_and_gas_fees(spark):
    gas_fields = {"gas_price": 10**6 * GWEI, "gas_used": 100}
    payment_tx = make_transaction("0xa", 5, **gas_fields)
    transactions_df = transactions(
        spark,
        payment_tx,
        payment_tx,
        make_transaction("0xa", 99, status=0, **gas_fields),
        make_transaction("0xb", 2, to_address="0xa", **gas_fields),
    )
    balances_df = table(
        spark,
        schemas.BALANCES,
        [{"address": "0xA", "balance_wei": 32 * ETH, "fetched_at": BASE_TIME}],
    )
    daily_pnl_df = exposure.with_return_on_balance(
        exposure.daily_pnl(transactions_df, make_token_prices_df(spark)), balances_df
    )
    assert collect_sorted_tuples(
        daily_pnl_df, "wallet_address", "pnl_estimate", "return_on_balance"
    ) == [
        ("0xa", -3.2, -0.1),
        ("0xb", 2.9, None),
    ]


def test_risk_scores_for_low_to_high_risk_wallets(spark):
    low_risk_txs = [make_transaction("steady", to_address=f"0x{i}") for i in range(100)]
    transactions_df = transactions(
        spark,
        *low_risk_txs,
        make_transaction("reckless", status=0, gas_price=900 * GWEI),
        make_transaction("unpublished"),
    )
    wallets = [
        make_published_wallet("steady", 0.9),
        make_published_wallet("reckless", 0.9),
        make_published_wallet("unknown", 0.9),
    ]
    wallets.append(
        make_published_wallet("dormant", 0.9, success_rate=0.5, transaction_count=50)
    )
    risk_scores = collect_by_key(
        exposure.compute_risk_scores(
            transactions_df, table(spark, schemas.PUBLISHED_WALLETS, wallets)
        ),
        "wallet_address",
        "risk_score",
    )
    assert risk_scores == pytest.approx(
        {"steady": 0.0035, "dormant": 0.5, "reckless": 0.998, "unknown": 1.0}
    )
