"""Many-to-one joins that handle very large lookup tables and severe key skew (e.g. a third of rows on one key)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
)

from rowloom.cluster.sizes import measure_size_bytes
from rowloom.limits import BROADCAST_BYTES, KEY_ROWS

# Salt at most this many of the most frequent keys. Any key beyond the cap has under 1/100,000 of all rows
# and is joined or grouped without salting.
MAX_SKEWED_KEYS = 100_000
# Expected sample count for a key at the skew threshold, which estimates its row count to within about 6%.
_SAMPLES_AT_LIMIT = 256


def find_skewed_keys(
    df: DataFrame, key: str, threshold: int, **conditions: Column
) -> DataFrame | None:
    """Find the keys for which any of `conditions` matches more than `threshold` rows.

    Returns the keys and their counts with a broadcast hint, or None if no key is skewed. The counts only
    affect partitioning, never results, so they are estimated from a sample to avoid a full shuffle.
    """
    fraction = min(1.0, _SAMPLES_AT_LIMIT / threshold)
    estimates = (
        (count_if(condition) / fraction).alias(name)
        for name, condition in conditions.items()
    )
    max_count = greatest(lit(0), *conditions)
    skewed_df = (
        df.sample(fraction, seed=0)
        .groupBy(key)
        .agg(*estimates)
        .where(max_count > threshold)
        .orderBy(max_count.desc())
    )
    skewed_keys = skewed_df.limit(MAX_SKEWED_KEYS).toArrow()
    return (
        broadcast(df.sparkSession.createDataFrame(skewed_keys))
        if skewed_keys.num_rows
        else None
    )


def salt_bucket_count(row_count: Column, rows_per_bucket: int) -> Column:
    """Return the number of salt buckets for a key with `row_count` rows, or 1 if the count is null."""
    return greatest(ceil(row_count / rows_per_bucket), lit(1)).cast("int")


class LookupJoiner:
    """Joins `facts_df` to lookup tables of about `table_bytes` bytes with one or a few rows per key.

    A table within the broadcast limit is broadcast to avoid shuffling the facts. A larger one uses a shuffle
    join, in which skewed keys are salted and their lookup rows replicated per salt. Skewed keys are detected
    once, so iterative solvers reuse one `LookupJoiner` across passes. If the facts are expensive to compute,
    pass a cheaper DataFrame with the same skewed keys as `like`.
    """

    def __init__(
        self,
        facts_df: DataFrame,
        key: str,
        table_bytes: float,
        like: DataFrame | None = None,
    ):
        spark = facts_df.sparkSession
        self._facts, self._key = facts_df, key
        self._broadcast = table_bytes <= BROADCAST_BYTES.of(spark)
        self._key_rows = KEY_ROWS.of(spark)
        self._heavy = None
        if not self._broadcast:
            self._heavy = find_skewed_keys(
                facts_df if like is None else like, key, self._key_rows, _rows=lit(True)
            )

    def join(
        self, lookup_df: DataFrame, how: str = "inner", tasks: int | None = None
    ) -> DataFrame:
        """Join the facts to `lookup_df`.

        Spark sizes tasks by their input, so set the partition count with `tasks` if the joined rows are much wider.
        """

        def maybe_repartition(df: DataFrame, *keys: str) -> DataFrame:
            return df.repartition(tasks, *keys) if tasks else df

        def sort_merge_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
            return maybe_repartition(left, *keys).join(
                maybe_repartition(right, *keys).hint("merge"), list(keys), how
            )

        if self._broadcast:
            return maybe_repartition(self._facts, *self._facts.columns).join(
                broadcast(lookup_df), self._key, how
            )
        if self._heavy is None:
            return sort_merge_join(self._facts, lookup_df, self._key)
        num_buckets = salt_bucket_count(col("_rows"), self._key_rows)
        # Salting by partition id also distributes duplicate rows, and is stable across task retries.
        salted_facts_df = self._salted(self._facts, spark_partition_id() % num_buckets)
        salted_lookup_df = self._salted(
            lookup_df, explode(sequence(lit(0), num_buckets - 1))
        )
        return sort_merge_join(
            salted_facts_df, salted_lookup_df, self._key, "_salt"
        ).drop("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(self._heavy, self._key, "left")
            .withColumn("_salt", salt)
            .drop("_rows")
        )


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a one-off join, choosing the strategy from the measured size of `lookup_df`.

    `lookup_df` is read twice, so materialize it first if it is expensive to compute.
    """
    return LookupJoiner(facts_df, key, measure_size_bytes(lookup_df), like).join(
        lookup_df, how
    )


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    most_rows: float = math.inf,
    like: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join with skewed keys salted, for a lookup table that grows with the facts and is never broadcast.

    `most_rows` is an upper bound on the fact row count. Skew detection is skipped if it is within the skew threshold.
    """
    if most_rows <= KEY_ROWS.of(facts_df.sparkSession):
        return facts_df.join(lookup_df.hint("merge"), key, how)
    return LookupJoiner(facts_df, key, math.inf, like).join(lookup_df, how)
