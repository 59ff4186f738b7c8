"""Skew-resistant many-to-one joins.

An omnibus account, a placeholder id or null can be the join key for a third of a table, and a
hash join would send all of those rows to one task. The join strategy is chosen by data size, but
every strategy returns the same rows and none writes any data.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import normalize_sql
from feedgate.operators.frames import create_inline_table, union_all
from feedgate.runtime import estimated_bytes

KEY = "_key"
MAY_MATCH = "_may_match"
_SALT = "_salt"

# A key is hot once it has this fraction of an average task's rows, which also bounds the number of
# hot keys. They are detected from a sample, which affects only partitioning, not the result.
HOT_SHARE = 0.5
SAMPLE_FRACTION = 0.002
# Salt buckets are hash-partitioned, so it takes several per task to balance the load.
SALTS_PER_TASK = 8
# A hash table uses about 100 bytes per row, regardless of how well the source file compresses.
MAX_BROADCAST_ROWS = 1 << 20
# Prefiltering pays off once a table is this many times larger than the keys it is filtered by.
NARROWING_RATIO = 4


@dataclass(frozen=True)
class KeyBloomFilter:
    """A DataFrame-backed Bloom filter: each key sets four bits in one of ``size`` 64-bit words.

    There are no false negatives. At eight keys per word, the false positive rate is about 1 in 30.
    """

    words: DataFrame
    size: int

    MAX_SIZE = 1 << 22

    @classmethod
    def size_for(cls, rows: DataFrame) -> int:
        """Return the filter size in words for ``rows``, a multiple of the shuffle partition count.

        When rows are hash-partitioned by key, each task then fills a disjoint set of words.
        """
        num_partitions = _shuffle_partitions(rows)
        return num_partitions * math.ceil(
            min(estimated_bytes(rows) // 16 + 1, cls.MAX_SIZE) / num_partitions
        )

    @staticmethod
    def marks(key_hash: Column, size: int) -> tuple[Column, Column]:
        """Return the word index and bitmask for a key, given its ``hash``."""
        mixed_hash = F.xxhash64(key_hash)
        bitmask = F.lit(0).cast("long")
        for shift in (40, 46, 52, 58):
            bit_index = F.shiftright(mixed_hash, shift).bitwiseAND(63).cast("int")
            bitmask = bitmask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            )
        return F.pmod(key_hash, F.lit(size)), bitmask

    @classmethod
    def of(cls, rows: DataFrame, key: Column) -> KeyBloomFilter:
        size = cls.size_for(rows)
        word_index, bitmask = cls.marks(F.hash(key), size)
        return cls(
            rows.groupBy(word_index.alias("word")).agg(F.bit_or(bitmask).alias("bits")),
            size,
        )

    def probe(self, table: DataFrame, key: Column) -> DataFrame:
        """Add a :data:`MAY_MATCH` flag for keys that may be in the filter, without a shuffle."""
        # A semi join would recompute the key and its hash for each bit tested.
        hashed_df = table.withColumn("_hashed", F.hash(key))
        word_index, bitmask = self.marks(F.col("_hashed"), self.size)
        words_df = F.broadcast(self.words.selectExpr("word AS _word", "bits AS _bits"))
        probed_df = hashed_df.join(words_df, word_index == F.col("_word"), "left")
        all_bits_set = bitmask.bitwiseAND(F.bitwise_not("_bits")).eqNullSafe(0)
        return probed_df.withColumn(MAY_MATCH, all_bits_set).drop(
            "_hashed", "_word", "_bits"
        )

    def narrow(self, table: DataFrame, key: Column) -> DataFrame:
        """Prefilter a table to the rows whose key may be in the filter, without a shuffle."""
        if _is_negligible(table):
            return table
        return self.probe(table, key).filter(MAY_MATCH).drop(MAY_MATCH)


def select_with_join_key(rows: DataFrame, column: str, *exprs: str) -> DataFrame:
    """Select the normalized ``column`` as :data:`KEY`, plus the given SQL expressions."""
    return rows.selectExpr(f"{normalize_sql(column)} AS {KEY}", *exprs)


def fits_broadcast(rows: DataFrame, at_most: Callable[[], int] | None = None) -> bool:
    """Whether rows are within ``spark.sql.autoBroadcastJoinThreshold`` and few enough.

    They are counted unless their estimate is below one byte for each permitted row. Where that
    would compute costly rows a second time, ``at_most`` gives a bound on their number instead.
    """
    if not _is_estimated_broadcastable(rows):
        return False
    count_rows = at_most or rows.count
    return (
        estimated_bytes(rows) <= MAX_BROADCAST_ROWS
        or count_rows() <= MAX_BROADCAST_ROWS
    )


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, key: Column, column: str = KEY
) -> DataFrame:
    """Drop most rows of a much larger table whose ``column`` matches no ``key`` in ``rows``.

    The Bloom filter lets a delivery join against a long history without shuffling all of it.
    """
    if _is_negligible(table):
        return table
    keys_df = rows.select(key.cast(dict(table.dtypes)[column]).alias(column))
    if estimated_bytes(table) <= NARROWING_RATIO * estimated_bytes(keys_df):
        return table
    return KeyBloomFilter.of(keys_df, F.col(column)).narrow(table, F.col(column))


def compute_hot_key_salt_counts(weights: DataFrame) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets, given :data:`KEY` and ``copies``.

    Null counts as a key. Bucket counts are proportional to row counts and total a few per task.
    """
    num_partitions = _shuffle_partitions(weights)
    counts_df = weights.rollup(F.xxhash64(KEY).alias("hash")).agg(
        F.sum("copies").alias("copies")
    )
    top_counts = dict(
        counts_df.orderBy(F.desc("copies")).take(int(num_partitions / HOT_SHARE) + 1)
    )
    rows_per_task = top_counts.pop(None, 0) / num_partitions
    return {
        key_hash: math.ceil(SALTS_PER_TASK * max(row_count / rows_per_task, 1))
        for key_hash, row_count in top_counts.items()
        if row_count >= HOT_SHARE * rows_per_task
    }


def lookup(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    how: str = "left",
    *,
    sample_from: DataFrame | None = None,
    weights: DataFrame | None = None,
    at_most: Callable[[], int] | None = None,
) -> DataFrame:
    """Join each row with the row of ``table`` whose :data:`KEY` equals ``key``.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. ``table`` holds one row per key, and a
    null key matches nothing; use a struct key for null-safe matching.

    A table confirmed to be small is broadcast. Otherwise both sides are shuffled, with each hot
    key salted across tasks and its table row replicated for every salt. Pass ``sample_from`` to
    sample the key distribution from a cheaper DataFrame than ``rows``. Pass ``weights``, the row
    count (``copies``) per :data:`KEY`, so that ``rows`` is scanned only for the join itself.
    Pass ``at_most`` when an upper bound on the row count of ``table`` is cheaper than counting.
    """
    keyed_df = rows.withColumn(KEY, key)
    if fits_broadcast(table, at_most):
        return _broadcast_join(keyed_df, table, how)

    sample_source_df = rows if sample_from is None else sample_from
    if weights is None:
        table = prefilter_by_keys(table, rows, key)
        weights = sample_source_df.sample(SAMPLE_FRACTION, seed=0).select(
            key.alias(KEY), F.expr("1 copies")
        )
    salt_counts = (
        {}
        if _is_estimated_broadcastable(sample_source_df)
        else compute_hot_key_salt_counts(weights)
    )
    if not salt_counts:
        # Spark would broadcast a table with a small size estimate, whatever its actual row count.
        right_df = table.hint("merge") if _is_estimated_broadcastable(table) else table
        return keyed_df.join(right_df, KEY, how).drop(KEY)

    salt_counts_df = F.broadcast(
        create_inline_table(rows.sparkSession, ["_hash", "_salts"], salt_counts.items())
    )
    # Ids with a common prefix sort slowly, so the salt includes the key's hash and is sorted first.
    is_string_key = dict(keyed_df.dtypes)[KEY] == dict(table.dtypes)[KEY] == "string"
    sort_prefix = F.xxhash64(KEY) if is_string_key else F.lit(0)

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_counts_df = df.join(
            salt_counts_df, F.xxhash64(KEY) == F.col("_hash"), "left"
        ).fillna(1, "_salts")
        with_salt_df = with_counts_df.withColumn(_SALT, F.expr(salt_sql)).drop(
            "_hash", "_salts"
        )
        return with_salt_df.withColumn(_SALT, sort_prefix.bitwiseXOR(F.col(_SALT)))

    # Salting by input partition also spreads identical rows, and unlike a random salt it sends a
    # row to the same partition when a failed task is retried.
    salted_df = with_salt(keyed_df, "pmod(spark_partition_id(), _salts)")
    replicated_df = with_salt(table, "explode(sequence(0, _salts - 1))")
    return salted_df.join(replicated_df, [_SALT, KEY], how).drop(KEY, _SALT)


def sparse_lookup(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    how: str = "left",
    *,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`lookup` on a string key against a materialized table that few rows match.

    If the table is too large to broadcast, a Bloom filter of its keys selects the rows to shuffle.
    A ``left`` or ``anti`` join scans the input again for the other rows, which are not shuffled.
    """
    if fits_broadcast(table):
        return _broadcast_join(rows.withColumn(KEY, key), table, how)
    probed_df = KeyBloomFilter.of(table, F.col(KEY)).probe(rows, key)
    candidates_df = probed_df.filter(MAY_MATCH).drop(MAY_MATCH)
    joined_df = lookup(
        candidates_df, key, table, how, sample_from=rows, weights=weights
    )
    if how in ("inner", "semi"):
        return joined_df
    return union_all([joined_df, probed_df.filter(~F.col(MAY_MATCH)).drop(MAY_MATCH)])


def _broadcast_join(keyed_df: DataFrame, table: DataFrame, how: str) -> DataFrame:
    return keyed_df.join(table.hint("broadcast"), KEY, how).drop(KEY)


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _is_estimated_broadcastable(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= _broadcast_limit(rows)


def _is_negligible(rows: DataFrame) -> bool:
    return NARROWING_RATIO * estimated_bytes(rows) <= _broadcast_limit(rows)


def _broadcast_limit(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
