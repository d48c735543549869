"""Source tables.

Each source is one Parquet dataset per table under a folder.  Readers only
name the table; column pruning and filter pushdown come from Catalyst as long
as callers select and filter with plain column expressions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import work_path

SOURCE_TABLES = ("parties", "loads", "spends", "fees", "movements", "emails", "logins",
                 "incidents", "storefronts", "opportunities", "score_history",
                 "model_scores")

# Column of each event table that identifies one event; rows repeating it are
# exact copies and count once.
EVENT_KEYS = {
    "loads": "load_id",
    "spends": "spend_id",
    "fees": "fee_id",
    "emails": "email_event_id",
    "logins": "login_id",
    "movements": "movement_id",
    "incidents": "incident_id",
    "storefronts": "store_id",
}


class Sources:
    """Lazy access to the source tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet",
                 memoize: bool = False):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}
        # With memoize, shared intermediate tables (de-duplicated events, the
        # active population of a cut) are stored once and reused by every
        # block and cut of a wide job such as a panel.
        self.memo: dict | None = {} if memoize else None

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.{self.fmt}" if self.fmt == "parquet" else \
            f"{self.data_dir}/{name}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.format(self.fmt).load(self.path(name))
        return self._cache[name]

    def replace(self, name: str, frame: DataFrame) -> None:
        """Reads `frame` wherever the table of that name is asked for."""
        self._cache[name] = frame

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return self.table(name)
        raise AttributeError(name)


def stored(frame: DataFrame, *name: str) -> DataFrame:
    """The frame written to the work folder and read back, so that readers take only the columns and rows they need."""
    path = work_path(frame.sparkSession, *name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def memoized(src, key, build):
    """``build()``, stored once per key when ``src`` memoizes."""
    memo = getattr(src, "memo", None)
    if memo is None:
        return build()
    if key not in memo:
        memo[key] = stored(build(), "shared")
    return memo[key]


def distinct_events(df: DataFrame, key: str) -> DataFrame:
    """One row per event id (copies of an event are exact repeats).

    Shuffles on the event id, which spreads a hot account evenly.
    """
    return df.dropDuplicates([key])


def events(src, name: str, where: Column) -> DataFrame:
    """The events of a table that meet a condition, each once.

    A source that memoizes stores the table without its copies once, for all
    conditions. An account's events lie together, in several files if they are
    many, so that later sums for each account have little left to shuffle.
    """
    key = EVENT_KEYS[name]
    if getattr(src, "memo", None) is None:
        return distinct_events(src.table(name).where(where), key)
    table = src.table(name)
    order = [c for c in ("account_id", "payer_id") if c in table.columns][:1] + [key]
    return memoized(src, name, lambda: table.repartitionByRange(*order).dropDuplicates(order)).where(where)


def narrowed(src: Sources, accounts: DataFrame, until: Column) -> Sources:
    """A source that holds only the events of some accounts up to a time, stored once for all that read them.

    Most accounts aren't active at a given cut, so sums for each account have far
    fewer events and accounts to go through. Movements, which have two accounts,
    and storefronts stay whole. A source that doesn't memoize is returned as it is.
    """
    if src.memo is None:
        return src

    def own(name: str) -> DataFrame:
        return stored(events(src, name, F.col("ts") <= until).join(accounts, "account_id", "left_semi"), "shared")

    names = [name for name in EVENT_KEYS if {"account_id", "ts"} <= set(src.table(name).columns)]
    out = Sources(src.spark, src.data_dir, src.fmt, memoize=True)
    out._cache = src._cache
    with ThreadPoolExecutor(len(names)) as pool:
        out.memo = src.memo | dict(zip(names, pool.map(own, names)))
    return out
