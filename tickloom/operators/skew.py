"""Skew-aware window functions and joins.

One busy symbol, run or account can hold a third of all rows, and a regular window or join would
send them all to one task. :class:`SkewedGroups` detects these hot keys with a cheap count and
splits only their groups; all other rows are processed as usual. Results are the same either way.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import div, ceil_div

HOT_GROUP_SETTING = "spark.tickloom.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000

# Caps the number of broadcast hot keys and of salts per key. If the cap would be exceeded, the
# threshold is raised to total rows / MAX_HOT_GROUPS, so fewer than this many groups can be hot.
MAX_HOT_GROUPS = 20_000


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is split."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def adaptive_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregated ``lookup``, letting adaptive query execution handle skew.

    Use when ``df`` is too expensive to count first. Spark splits a skewed join only if both sides
    come directly from a shuffle, so the lookup must not retain its aggregation's partitioning.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)


@dataclass(frozen=True)
class SkewedGroups:
    """Grouping columns, which must not be null, and the hot keys detected for them."""

    keys: tuple[str, ...]
    hot_rows: int
    hot: DataFrame | None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], weight: Column | None = None
    ) -> Self:
        """Detect hot keys by row count, or by total ``weight``. This runs one small Spark job.

        The sizes affect only partitioning, so ``df`` may be any cheap proxy for the data that will
        be processed, such as the table before parsing or deduplication.
        """
        spark = df.sparkSession
        threshold = get_hot_group_threshold(spark)
        size = F.col("_size")
        total = F.sum(F.lit(1) if weight is None else weight)
        sizes = df.groupBy(*keys).agg(total.alias("_size"))

        def find_hot_keys(max_size: int) -> DataFrame:
            largest = (
                sizes.filter(size > max_size).orderBy(size.desc()).limit(MAX_HOT_GROUPS)
            )
            return largest.select(*keys, ceil_div(size, max_size).alias("_salts"))

        hot_keys = find_hot_keys(threshold).toArrow()
        if sum(hot_keys["_salts"].to_pylist()) > MAX_HOT_GROUPS:
            threshold = max(
                threshold, sizes.agg(ceil_div(F.sum(size), MAX_HOT_GROUPS)).first()[0]
            )
            hot_keys = find_hot_keys(threshold).toArrow()
        if not len(hot_keys):
            return cls(tuple(keys), threshold, None)
        hot_keys_df = F.broadcast(
            spark.createDataFrame(hot_keys, find_hot_keys(threshold).schema)
        )
        return cls(tuple(keys), threshold, hot_keys_df)

    def blocks(self, position: Column, rows_per_position: int = 1) -> Column:
        """Bucket positions of about ``rows_per_position`` rows into slices for :meth:`scan`."""
        return div(position, max(1, self.hot_rows // (8 * rows_per_position)))

    def together(self, df: DataFrame) -> DataFrame:
        """Repartition by the grouping keys if none is hot, so later steps avoid a shuffle."""
        return df.repartition(*self.keys) if self.hot is None else df

    def with_shares(self, df: DataFrame, name: str) -> DataFrame:
        """Add the salt count of each row's group, ``ceil(size / hot_rows)``; null unless hot."""
        if self.hot is None:
            return df.withColumn(name, F.lit(None).cast("bigint"))
        return self._flag_hot(df).withColumnRenamed("_salts", name)

    def scan(
        self,
        df: DataFrame,
        *,
        order_by: Sequence[Column | str],
        slice_by: Column,
        number: str | None = None,
        first_number: int = 0,
        sums: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add row numbers, running sums and previous values per group, in ascending order.

        Hot groups are split into slices that are processed in parallel. Values from preceding
        slices are then carried over from a summary with one row per slice.

        :param slice_by: bucket of the sort key; must be non-null and non-decreasing in sort order.
        :param number: name of the row number column, which starts at ``first_number`` per group.
        :param sums: running sums of non-null values, including the current row and its ties.
        :param previous: expressions whose last non-null value before the current row is added.
        """
        sums, previous = dict(sums or {}), dict(previous or {})

        def add_window_columns(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
            window = Window.partitionBy(*keys).orderBy(*order_by)
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            exprs = {name: F.sum(value).over(window) for name, value in sums.items()}
            exprs |= {
                name: F.last(value, True).over(preceding)
                for name, value in previous.items()
            }
            if number:
                exprs[number] = F.row_number().over(window).cast("bigint") + (
                    first_number - 1
                )
            return input_df.withColumns(exprs)

        if self.hot is None:
            return add_window_columns(df, self.keys)

        slice_keys = [*self.keys, "_slice"]
        # Spark would infer this filter for only one of the two branches below, which would prevent
        # it from reusing their upstream shuffles.
        keyed = df.filter(reduce(and_, map(F.isnotnull, self.keys)))
        sliced = self._flag_hot(keyed).withColumn(
            "_slice", F.when(F.isnotnull("_salts"), slice_by)
        )
        totals = {**sums, number: F.lit(1)} if number else sums
        carry_df = self._carry(
            sliced.filter(F.isnotnull("_slice")), order_by, totals, previous
        )
        carry = F.col("_carry")
        return (
            add_window_columns(sliced.drop("_salts"), slice_keys)
            .join(carry_df, slice_keys, "left")
            .withColumns(
                {
                    name: F.col(name) + F.coalesce(carry[name], F.lit(0))
                    for name in totals
                }
                | {name: F.coalesce(name, carry[name]) for name in previous}
            )
            .drop("_slice", "_carry")
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        salt_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Inner- or left-join ``df`` to a ``lookup`` with few rows per key.

        Rows with a hot key are salted with a hash of ``salt_by``, and the matching lookup rows are
        replicated for every salt value.
        """
        if self.hot is None:
            return df.join(lookup, list(self.keys), how)
        n_salts = F.coalesce("_salts", F.lit(1))
        salted = self._flag_hot(df).withColumn(
            "_salt", F.pmod(F.xxhash64(*salt_by), n_salts)
        )
        replicated = self._flag_hot(lookup).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        joined = salted.drop("_salts").join(
            replicated.drop("_salts"), [*self.keys, "_salt"], how
        )
        return joined.drop("_salt")

    def with_totals(
        self, df: DataFrame, salt_by: Sequence[str], **totals: Column
    ) -> DataFrame:
        """Add group-level aggregates to each row via a window, or a salted join if a key is hot."""
        if self.hot is None:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: total.over(window) for name, total in totals.items()}
            )
        agg_exprs = (total.alias(name) for name, total in totals.items())
        return self.join(df, df.groupBy(*self.keys).agg(*agg_exprs), salt_by)

    def _flag_hot(self, df: DataFrame) -> DataFrame:
        return df.join(self.hot, list(self.keys), "left")

    def _carry(
        self,
        sliced: DataFrame,
        order_by: Sequence[Column | str],
        totals: Mapping[str, Column],
        previous: Mapping[str, Column],
    ) -> DataFrame:
        """Return, per slice, the totals and last values of all preceding slices in its group."""
        sort_key = F.struct(*order_by)
        summary = sliced.groupBy(*self.keys, "_slice").agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in previous.items()
            ),
        )
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = F.struct(
            *(F.sum(name).over(preceding).alias(name) for name in totals),
            *(F.last(name, True).over(preceding).alias(name) for name in previous),
        )
        return summary.select(*self.keys, "_slice", carry.alias("_carry"))
