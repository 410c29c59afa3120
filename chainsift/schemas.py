"""Schema definitions for all inputs and stored tables."""

# ETH with wei precision: AMOUNT for individual values, TOTAL for sums.
AMOUNT = "decimal(36,18)"
TOTAL = "decimal(38,18)"

# Token amounts can be 256 bits, too wide for any Spark numeric type, so they are stored as decimal strings.
TOKEN_TRANSFERS = "array<struct<contract_address:string,from_address:string,to_address:string,value:string>>"

CHARACTERISTICS = """struct<is_large_transaction:boolean, is_high_gas:boolean,
    has_contract_interaction:boolean, has_token_transfers:boolean>"""

# Inputs

BLOCKS = """block_number bigint, block_time bigint,
    txs array<struct<hash:string, from_address:string, to_address:string, value_wei:string,
                     gas_price:bigint, gas:bigint, input_data:string>>"""

LOGS = "array<struct<address:string, topics:array<string>, log_data:string>>"

RECEIPTS = f"transaction_hash string, gas_used bigint, status int, contract_address string, logs {LOGS}"

TRANSACTIONS = f"""hash string, block_number bigint, transaction_index bigint, block_timestamp timestamp,
    from_address string, to_address string, value {AMOUNT}, gas_price bigint, gas_limit bigint,
    input_data string, gas_used bigint, status int, contract_address string, token_transfers {TOKEN_TRANSFERS}"""

REQUIRED_TRANSACTION_COLUMNS = (
    "hash",
    "block_number",
    "block_timestamp",
    "from_address",
    "value",
    "gas_price",
    "gas_used",
    "gas_limit",
    "status",
)

MESSAGES = "message_id bigint, received_at timestamp, payload string, processing_seconds double"

BALANCES = "address string, balance_wei decimal(38,0), fetched_at timestamp"

TOKEN_PRICES = "token string, quoted_at timestamp, price_eth double, decimals int"

LENDING_TRANSACTIONS = f"""hash string, block_timestamp timestamp, from_address string, to_address string,
    gas_price bigint, gas_used bigint, status int, input_data string, logs {LOGS}"""

LENDING_MARKETS = "market string, liquidation_method string, liquidation_topic string"

WATCHLIST = "address string"

RECIPIENTS = "channel string, recipient string"

WALLET_FEATURES = f"""from_address string, total_volume {AMOUNT}, avg_transaction_value double,
    transaction_count bigint, success_rate double, avg_gas_price double, unique_recipients bigint,
    unique_contracts bigint, transactions_per_day double, recipient_diversity double,
    contract_interaction_rate double, mev_score double, high_gas_transactions bigint,
    potential_sandwich_attacks bigint, category string, score double"""

PUBLISHED_WALLETS = f"""wallet_address string, score double, wallet_category string, total_volume {AMOUNT},
    transaction_count bigint, success_rate double, mev_activity_score double, defi_interaction_score double,
    first_detected timestamp, last_activity timestamp, last_updated timestamp"""

# Alert topic payloads

TRANSACTION_ALERT = f"""alert_type string, transaction_hash string, from_address string, to_address string,
    value {AMOUNT}, gas_price bigint, score double, block_number bigint, timestamp timestamp,
    characteristics {CHARACTERISTICS}"""

WALLET_UPDATE = f"""alert_type string, wallet_address string, score double, transaction_count bigint,
    total_volume {TOTAL}, success_rate double, trigger_transaction string, timestamp timestamp"""

# Lake

LAKE = f"{TRANSACTIONS}, has_receipt boolean, block_date date"

REJECTED_ENTRIES = "block_number bigint, transaction_index bigint, reject_reason string, entry string, block_date date"

VIOLATIONS = "hash string, rule string, block_number bigint, row_count bigint"

RULE_COUNTS = "rule string, violations bigint"

WALLET_STATS = f"""from_address string, transaction_count bigint, total_volume {TOTAL},
    successful_transactions bigint, high_gas_transactions bigint, unique_recipients bigint,
    first_transaction timestamp, last_transaction timestamp"""

# Staging

STAGED_TRANSACTIONS = f"""hash string, block_number bigint, block_timestamp timestamp, from_address string,
    to_address string, value {AMOUNT}, gas_price bigint, gas_limit bigint, input_data string, gas_used bigint,
    status int, contract_address string, token_transfers {TOKEN_TRANSFERS}, created_at timestamp, block_date date"""

STAGED_PROFILES = f"""from_address string, total_volume {TOTAL}, avg_transaction_value double,
    transaction_count bigint, success_rate double, avg_gas_price double, unique_recipients bigint,
    unique_contracts bigint, transactions_per_day double, recipient_diversity double,
    contract_interaction_rate double, mev_score double, high_gas_transactions bigint,
    potential_sandwich_attacks bigint, cluster int, category string, score double, is_qualified boolean,
    created_at timestamp, updated_at timestamp"""

RANKED_WALLETS = f"""from_address string, rank bigint, score double, total_volume {TOTAL},
    transaction_count bigint, success_rate double, avg_gas_price double, unique_recipients bigint,
    unique_contracts bigint, category string, first_detected timestamp, last_updated timestamp"""

# Production

PRODUCTION_WALLETS = f"""wallet_address string, score double, wallet_category string, total_volume {TOTAL},
    transaction_count bigint, success_rate double, mev_activity_score double, defi_interaction_score double,
    confidence_level string, first_detected timestamp, last_activity timestamp, last_updated timestamp,
    risk_score double"""

ALERTED_TRANSACTIONS = f"""transaction_hash string, block_number bigint, block_timestamp timestamp,
    from_address string, to_address string, value {AMOUNT}, gas_price bigint, score double, severity string,
    characteristics {CHARACTERISTICS}, processed_at timestamp, block_date date"""

DAILY_ALERT_STATS = f"""block_date date, transaction_count bigint, unique_wallets bigint, total_volume {TOTAL},
    avg_score double, critical_alerts bigint, high_alerts bigint"""

DAILY_PERFORMANCE = f"""wallet_address string, date_recorded date, daily_volume {TOTAL}, daily_transactions bigint,
    daily_success_rate double, daily_gas_spent {TOTAL}, daily_mev_opportunities bigint, pnl_estimate double"""

DAILY_PNL = f"""wallet_address string, date_recorded date, eth_received {TOTAL}, eth_sent {TOTAL},
    gas_spent {TOTAL}, tokens_received double, tokens_sent double, unvalued_transfers bigint, pnl_estimate double"""

PROFIT_CONSISTENCY = """wallet_address string, active_days bigint, profitable_days bigint, win_rate double,
    longest_streak bigint, total_pnl double, pnl_volatility double, max_drawdown double"""

LIQUIDATORS = f"""wallet_address string, attempts bigint, failed_attempts bigint, liquidations bigint,
    borrowers bigint, tokens_received double, tokens_sent double, unvalued_transfers bigint, gas_spent {TOTAL},
    profit double"""

MEV_EARNINGS = f"""wallet_address string, strategy string, extractions bigint, revenue double, cost double,
    unvalued_transfers bigint, gas_spent {TOTAL}, profit double"""

WALLET_RISK = """wallet_address string, observed_transactions bigint, failure_rate double, high_gas_share double,
    counterparty_concentration double, largest_transfer_share double, thin_history double, risk_score double"""

ENRICHED_TRANSACTIONS = f"""transaction_hash string, block_number bigint, block_timestamp timestamp,
    from_address string, to_address string, value {AMOUNT}, gas_price bigint, gas_used bigint,
    transaction_fee {TOTAL}, blockchain string, is_qualified boolean, confidence double, wallet_tier string,
    block_date date"""

WALLET_INSIGHTS = f"""wallet_address string, blockchain string, total_volume {TOTAL}, avg_gas_price double,
    transaction_frequency double, success_rate double, unique_contracts bigint, wallet_age_days int,
    confidence_score double, tier string, balance {TOTAL}, is_whale boolean"""

# Models

MODEL_COMPARISON = """model string, train_rows bigint, test_rows bigint, auc double, cv_mean double, cv_std double,
    is_best boolean"""

MODEL_METRICS = (
    "model string, auc double, cv_mean double, cv_std double, trained_at timestamp"
)

CLASSIFICATION_REPORTS = "model string, entry string, precision double, recall double, f1 double, support bigint"

FEATURE_IMPORTANCES = "rank int, feature string, importance double"

PREDICTED_WALLETS = "from_address string, probability double"

# Transaction stream tables

RECEIPT_OUTCOMES = f"""hash string, gas_used bigint, status int, contract_address string,
    token_transfers {TOKEN_TRANSFERS}"""

DAILY_WALLETS = "block_date date, from_address string"

REJECTED_MESSAGES = (
    "message_id bigint, received_at timestamp, payload string, reject_reason string"
)

RUNNING_WALLETS = f"""from_address string, transaction_count bigint, total_volume {TOTAL},
    successful_transactions bigint, high_gas_transactions bigint, recipients array<string>"""

COUNTERPARTY_TOTALS = f"""address string, recipient string, transaction_count bigint, total_volume {TOTAL},
    total_gas_used bigint, successful_transactions bigint, high_gas_transactions bigint,
    large_transactions bigint, first_seen timestamp, last_seen timestamp"""

THRESHOLD_ALERTS = "message_id bigint, rule string, hash string, from_address string, observed double, threshold double"

HOURLY_BURSTS = f"""from_address string, to_address string, hour_start timestamp, transaction_count bigint,
    total_volume {TOTAL}, high_gas_transactions bigint"""

KNOWN_WALLET_MOVES = f"""message_id bigint, wallet_address string, is_watched boolean, wallet_score double,
    wallet_category string, hash string, to_address string, value {AMOUNT}"""

FEED_DELAY = "hour_start timestamp, messages bigint, slow_messages bigint, p50_ms bigint, p99_ms bigint"

# Alert service tables

REJECTED_ALERTS = f"feed string, {REJECTED_MESSAGES}"

WAITING_ALERTS = f"""feed string, {MESSAGES}, alert_type string, wallet_address string, transaction_hash string,
    value {AMOUNT}, score double, severity string"""

HANDLED_ALERTS = """feed string, message_id bigint, received_at timestamp, alert_type string, wallet_address string,
    severity string, score double, passed boolean, processing_seconds double"""

COOLDOWNS = "alert_type string, cooldown_wallet string, last_passed_at timestamp"

DELIVERIES = (
    "feed string, message_id bigint, channel string, recipient string, severity string"
)

CHAT_OUTBOX = """feed string, message_id bigint, color string, title string,
    fields array<struct<title:string,value:string>>, ts bigint, message string"""

EMAIL_OUTBOX = "feed string, message_id bigint, subject string, details array<string>, link_path string, body string"

ALERT_HISTORY = """alert_id string, alert_type string, severity string, wallet_address string,
    transaction_hash string, alert_data string, processed_at timestamp, feed string, message_id bigint,
    alert_date date"""

ALERT_COUNTS = "alert_type string, severity string, passed_alerts bigint"

GAUGES = """gauge string, series string, wallet_address string, reading double, received_at timestamp,
    feed string, message_id bigint"""

LATENCY_HISTOGRAM = (
    "bucket string, cumulative_count bigint, total_count bigint, total_seconds double"
)
