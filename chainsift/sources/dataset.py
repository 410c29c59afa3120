"""Input dataset for the built-in queries: a directory with one `<name>.parquet` per input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsift import schemas
from chainsift.sources.inputs import read_files, stream_files

INPUT_SCHEMAS = {
    "blockchain_transactions": schemas.TRANSACTIONS,
    "raw_blocks": schemas.BLOCKS,
    "raw_receipts": schemas.RECEIPTS,
    "transaction_feed": schemas.MESSAGES,
    "alert_feed": schemas.MESSAGES,
    "wallet_update_feed": schemas.MESSAGES,
    "wallet_balances": schemas.BALANCES,
    "wallet_features": schemas.WALLET_FEATURES,
    "published_wallets": schemas.PUBLISHED_WALLETS,
    "watchlist": schemas.WATCHLIST,
    "alert_recipients": schemas.RECIPIENTS,
    "token_prices": schemas.TOKEN_PRICES,
    "lending_transactions": schemas.LENDING_TRANSACTIONS,
    "lending_markets": schemas.LENDING_MARKETS,
}


class Dataset:
    """A reader for the named inputs in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named input."""
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named input as a batch DataFrame."""
        return self._on_all_cores(self._files(name), name)

    def stream(self, name: str) -> DataFrame:
        """Read the named input as a stream. Its files are unordered, so they are all read in one micro-batch."""
        return self._on_all_cores(
            stream_files(self._spark, self.path(name), INPUT_SCHEMAS[name]), name
        )

    def transactions(self) -> DataFrame:
        """Read the transaction history, the main input of most queries."""
        return self.table("blockchain_transactions")

    def _files(self, name: str) -> DataFrame:
        return read_files(self._spark, self.path(name), INPUT_SCHEMAS[name])

    def _on_all_cores(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition message inputs that have fewer files than cores, since parsing costs far more than the shuffle."""
        if INPUT_SCHEMAS[name] != schemas.MESSAGES:
            return df
        source_df = self._files(name)
        parallelism = self._spark.sparkContext.defaultParallelism
        if len(source_df.inputFiles()) >= parallelism:
            return df
        return df.repartition(
            max(parallelism, source_df.rdd.getNumPartitions()), "message_id"
        )
