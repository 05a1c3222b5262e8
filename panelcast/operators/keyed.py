"""Deduplication and joins that tolerate key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Broadcast threshold for tables whose size has been measured.
MAX_BROADCAST_BYTES = 256 * 1024**2

# Maximum Bloom filter size in 64-bit words, which keeps it small enough to broadcast.
SIEVE_WORDS = 2**20

_ROUTE = "_route"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest full row per key, ordered by ``order_cols`` with nulls first.

    Uses an aggregate rather than a window, so map-side partial aggregation reduces each key to
    one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, assuming that rows with the same key are identical."""
    agg_exprs = [F.first(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a ``lookup_df`` with one row per key.

    All lookup tables here grow with the data, so one is broadcast only if it is known to be small,
    from its measured ``table_bytes`` or Spark's auto-broadcast threshold. Otherwise AQE splits the
    skewed partitions of ``df``. It can only do so when no other operator relies on the join's
    shuffles, which is not the case if the lookup table was just grouped by the same key. Adding a
    hash of the key to the join keys forces dedicated shuffles without changing the matches.
    """
    if table_bytes is not None and table_bytes <= MAX_BROADCAST_BYTES:
        joined_df = df.join(F.broadcast(lookup_df), list(join_keys), how)
    else:
        joined_df = df.withColumn(_ROUTE, F.hash(*join_keys)).join(
            lookup_df.withColumn(_ROUTE, F.hash(*_cast_to_match(df, join_keys))),
            [*join_keys, _ROUTE],
            how,
        )
    added_cols = [
        name for name in joined_df.columns if name not in (*df.columns, _ROUTE)
    ]
    return joined_df.select(*df.columns, *added_cols)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys`` on all columns of ``keys``."""
    return lookup_join(df, keys, keys.columns, "left_semi")


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys`` and definite non-matches, without shuffling it.

    Each key sets two bits in a bounded-size Bloom filter. The first result contains every match,
    plus false positives at a rate that grows with the number of keys, so an exact check must follow.
    """

    def hash_to_word_and_mask(columns: Sequence[Column | str]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*columns)
        one = F.lit(1).cast("bigint")
        bit_positions = (
            F.shiftrightunsigned(key_hash, shift).bitwiseAND(63) for shift in (52, 58)
        )
        first_bit, second_bit = (
            F.call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions
        )
        return F.pmod(key_hash, F.lit(SIEVE_WORDS)), first_bit.bitwiseOR(second_bit)

    word_index, mask = hash_to_word_and_mask(_cast_to_match(df, keys.columns))
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = hash_to_word_and_mask(keys.columns)
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(might_match).drop(*bloom_df.columns), joined_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def _cast_to_match(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Cast the columns to their types in ``df``, since hash values depend on the data type."""
    return [F.col(name).try_cast(df.schema[name].dataType) for name in columns]


def as_of_join(
    left_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    date: str,
    measures: Sequence[str],
) -> DataFrame:
    """Look up each measure's latest non-null value on or before each date in ``left_df``.

    Returns one row per distinct key and date in ``left_df``, with each measure and its source date
    as ``<measure>_date``. History rows with the same key and date must be exact duplicates. Both
    inputs are aggregated to one row per key and date before forward-filling, so a left row never
    matches more than one history row.
    """
    events_df = (
        left_df.select(*keys, date, F.lit(True).alias("_probed"))
        .unionByName(
            history_df.select(*keys, date, *measures), allowMissingColumns=True
        )
        .dropna(subset=[*keys, date])
        .groupBy(*keys, date)
        .agg(*(F.max(name).alias(name) for name in ("_probed", *measures)))
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(date)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fill_exprs = {}
    for name in measures:
        fill_exprs[name] = F.last(name, ignorenulls=True).over(window)
        fill_exprs[f"{name}_date"] = F.max(
            F.when(F.col(name).isNotNull(), F.col(date))
        ).over(window)
    return events_df.withColumns(fill_exprs).filter("_probed").drop("_probed")
