"""Null-safe and skew-aware joins."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.sources.storage import input_bytes_within

# Compressed files can expand to 20x their size when loaded into a hash table.
BROADCAST_FILE_BYTES = 4 << 20
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Keys with fewer rows than this are too small to cause a straggler task.
HOT_KEY_MIN_ROWS = 10_000
HOT_KEY_SAMPLE_FRACTION = 0.01
# Salt buckets are hash-partitioned, so many small buckets are needed to balance the partitions.
SALTS_PER_PARTITION = 16


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = True,
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns, null-safe by default."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in right_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Join potentially skewed facts to a dimension with one or a few rows per key.

    The dimension is broadcast if its source files are small, so it must not contain more rows
    than those files. Otherwise both sides are shuffled: hot keys are salted to spread their fact
    rows across partitions, and only the dimension rows for those keys are replicated.

    Hot keys are detected by sampling. If the facts were deduplicated, pass the deduplication
    columns as ``row_key`` so that sampling is pushed below that shuffle instead of repeating it.
    """
    return join_dimensions(fact_df, {tuple(keys): dimension_df}, how, row_key=row_key)


def join_dimensions(
    fact_df: DataFrame,
    dimensions: Mapping[tuple[str, ...], DataFrame],
    how: str = "left",
    *,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Join several dimensions as in ``join_dimension``, detecting hot keys in a single pass."""
    shuffle_key_hashes = {
        keys: _key_hash(keys)
        for keys, dimension_df in dimensions.items()
        if input_bytes_within(dimension_df, BROADCAST_FILE_BYTES) is None
    }
    # Derive the salt from the row alone so that partitioning is deterministic across task retries.
    row_hash = F.xxhash64(*map(named, row_key or fact_df.columns))
    salt_counts = (
        _salts_needed(_sample_rows(fact_df, row_key), list(shuffle_key_hashes.values()))
        if shuffle_key_hashes
        else {}
    )
    for keys, dimension_df in dimensions.items():
        if keys not in shuffle_key_hashes:
            fact_df = fact_df.join(F.broadcast(dimension_df), list(keys), how)
        elif salt_counts:
            num_buckets = _salt_count(shuffle_key_hashes[keys], salt_counts)
            replicated_df = dimension_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
            )
            salted_df = fact_df.withColumn(
                "_salt", F.pmod(row_hash, num_buckets).cast("int")
            )
            fact_df = salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
        else:
            fact_df = fact_df.join(dimension_df, list(keys), how)
    return fact_df


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash join keys as strings so that equal int and bigint values get the same hash."""
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])


def _sample_rows(rows: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Sample rows for hot key detection. This only affects salting; every row is still joined."""
    if row_key:
        return rows.filter(
            F.hash(*row_key).between(0, int(HOT_KEY_SAMPLE_FRACTION * 2**32))
        )
    return rows.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)


def _salts_needed(sample_df: DataFrame, key_hashes: Sequence[Column]) -> dict[int, int]:
    """Map each hot key's hash to a number of salt buckets proportional to its row count."""
    hot_keys_df = (
        # Hashes are never null, so the null entry gives the total sample size.
        sample_df.select(F.explode(F.array(F.lit(None), *key_hashes)).alias("hash"))
        .groupBy("hash")
        .count()
        .filter(F.col("count") >= HOT_KEY_MIN_ROWS * HOT_KEY_SAMPLE_FRACTION)
        .orderBy(F.desc("count"), "hash")
    )
    row_counts = dict(hot_keys_df.take(MAX_HOT_KEYS * len(key_hashes) + 1))
    sample_size = row_counts.pop(None, 0)
    num_partitions = int(
        sample_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_buckets = SALTS_PER_PARTITION * num_partitions
    salt_counts = {
        key: math.ceil(total_buckets * count / sample_size)
        for key, count in row_counts.items()
    }
    return {
        key: num_buckets for key, num_buckets in salt_counts.items() if num_buckets > 1
    }


def _salt_count(key_hash: Column, salt_counts: Mapping[int, int]) -> Column:
    entries = [F.lit(number) for entry in salt_counts.items() for number in entry]
    salt_count_map = F.create_map(*entries).cast("map<bigint, int>")
    # Spark map lookups are linear, so a set membership check skips them for non-hot keys.
    return F.when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)
