"""Order-dependent operations that avoid sending a large group or a whole table to one task."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.evaluation import with_pushdown_barrier
from ledgerloom.session import shuffle_width
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import create_small_dataframe

SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 20

_SLICE = "_slice"
_CUTS = "_cuts"


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers in ascending order, nulls first, using a distributed sort."""
    return add_row_numbers_in_write_order(
        materialize(df.orderBy(*order_cols)), output_col
    )


def add_row_numbers_in_write_order(scan: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to the output of a single Parquet write, in write order.

    Each number is derived from the file name and row index, so it needs no shuffle and is stable
    across task retries. The offset table has one row per file, like Spark's own file listing.
    """
    if len(scan.inputFiles()) == 1:
        return scan.withColumn(output_col, F.col("_metadata.row_index") + 1)
    return _add_row_numbers_for_files(scan, output_col, _get_row_ranges_by_file(scan))


def iter_numbered_batches(
    scan: DataFrame, output_col: str, batch_size: int
) -> Iterator[DataFrame]:
    """Yield batches of rows numbered in write order. Each batch reads only the files it needs."""
    row_ranges = _get_row_ranges_by_file(scan)
    for start in range(1, sum(map(len, row_ranges.values())) + 1, batch_size):
        batch_files = [
            file
            for file, span in row_ranges.items()
            if span[0] < start + batch_size and span[-1] >= start
        ]
        numbered = _add_row_numbers_for_files(
            scan.where(F.col("_metadata.file_name").isin(batch_files)),
            output_col,
            row_ranges,
        )
        yield numbered.where(F.col(output_col).between(start, start + batch_size - 1))


def _get_row_ranges_by_file(scan: DataFrame) -> dict[str, range]:
    row_counts = dict(
        scan.select("_metadata.file_name").groupBy("file_name").count().collect()
    )
    files = sorted(row_counts, key=lambda file: (len(file), file))
    starts = accumulate((row_counts[file] for file in files), initial=1)
    return {
        file: range(start, start + row_counts[file])
        for file, start in zip(files, starts)
    }


def _add_row_numbers_for_files(
    scan: DataFrame, output_col: str, row_ranges: dict[str, range]
) -> DataFrame:
    file_starts = [(file, span[0]) for file, span in row_ranges.items()]
    offsets = create_small_dataframe(
        scan.sparkSession, file_starts, "_file STRING, _first BIGINT"
    )
    metadata_cols = F.col("_metadata.file_name").alias("_file"), F.col(
        "_metadata.row_index"
    ).alias(output_col)
    numbered = scan.select("*", *metadata_cols).join(offsets, "_file")
    return numbered.select(
        *scan.columns, (F.col("_first") + F.col(output_col)).alias(output_col)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant window functions over groups of any size.

    A standard window sorts each group in one task. This class samples the data to find large
    groups and range-partitions them into slices. Windows run within each slice, and cross-slice
    state is passed through a carry table with one row per slice. The range boundaries affect only
    load balancing, never the result. Their count depends on the number of shuffle partitions
    rather than on data volume, so the boundaries and carry tables are safe to broadcast. Small
    groups are not split and have a null slice id.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "OrderedGroups":
        """Group rows by non-null ``keys``, in ascending order of ``order_cols``.

        The input is read several times, so materialize it first if it is expensive to compute.
        Only ``ranked`` and ``medians`` support ties in the sort key.
        """
        sort_key = F.struct(*order_cols)
        boundaries, max_boundaries = _compute_range_boundaries(df, keys, sort_key)
        if max_boundaries == 0:
            # A constant null slice id lets the optimizer prune every carry table.
            return cls(df.withColumn(_SLICE, F.lit(None).cast("int")), keys, order_cols)
        sliced = df.join(F.broadcast(boundaries), list(keys), "left")
        sliced = sliced.withColumn(_SLICE, F.when(F.col(_CUTS).isNotNull(), 0))
        # Count the boundaries at or before each row by binary search, unrolled to stay in codegen.
        boundary_count = F.col(_SLICE)
        for bit in reversed(range(max_boundaries.bit_length())):
            boundary_reached = F.get(_CUTS, boundary_count + (2**bit - 1)) <= sort_key
            sliced = sliced.withColumn(
                _SLICE, boundary_count + F.when(boundary_reached, 2**bit).otherwise(0)
            )
        # Rows equal to a boundary get their own odd-numbered slice.
        on_boundary = F.get(_CUTS, boundary_count - 1).eqNullSafe(sort_key).cast("int")
        # Without the barrier, a slice filter inlines the search, which doubles in size per step.
        return cls(
            sliced.select(
                *df.columns,
                with_pushdown_barrier(_slice=2 * boundary_count - on_boundary),
            ),
            keys,
            order_cols,
        )

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame with any added columns, excluding the slice id."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows used by subsequent steps."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **steps: "Step") -> "OrderedGroups":
        """Add window columns, such as ``previous(...)``, using one shared carry table."""
        slice_window = Window.partitionBy(*self.keys, _SLICE)
        group_window = Window.partitionBy(*self.keys)
        sort_key = F.struct(*self.order)
        slice_exprs = {}
        carry_exprs = {}
        combined_exprs = {}
        for name, step in steps.items():
            direction = F.desc if step.backwards else F.asc
            carry_col = f"_carried_{name}"
            slice_exprs[name] = step.inside(
                slice_window.orderBy(*map(direction, self.order))
            )
            carry_exprs[carry_col] = step.across(
                group_window.orderBy(direction(_SLICE)), sort_key
            )
            combined_exprs[name] = step.combine(F.col(name), F.col(carry_col))
        df = (
            self._carry(**carry_exprs)
            .withColumns(slice_exprs)
            .withColumns(combined_exprs)
        )
        return replace(self, sliced=df.drop(*carry_exprs))

    def ranked(self, rank_col: str) -> DataFrame:
        """Add each row's rank within its group: 1 plus the number of rows strictly before it."""
        return self._rank(self._with_slice_counts(), rank_col).select(
            *self.rows.columns, rank_col
        )

    def medians(self, median_col: str, count_col: str) -> DataFrame:
        """Compute the exact median of the single sort column, and the row count, per group.

        For a large group, only the slices containing the middle rows are shuffled and sorted.
        """
        (value_col,) = self.order
        group_size = F.col(count_col)
        lower_rank = F.floor((group_size + 1) / 2)
        upper_rank = F.floor(group_size / 2) + 1
        contains_median = (F.col("_before") < upper_rank) & (
            F.col("_before") + F.col("_inside") >= lower_rank
        )
        candidates = (
            self._with_slice_counts()
            .withColumnRenamed("_size", count_col)
            .where(group_size.isNull() | contains_median)
        )
        ranked = self._rank(candidates, "_rank").withColumn(
            count_col, F.coalesce(group_size, F.count("*").over(self._salted_slice))
        )
        lower_value, upper_value = (
            F.max(F.when(F.col("_rank") <= rank, F.col(value_col).cast("double")))
            for rank in (lower_rank, upper_rank)
        )
        return ranked.groupBy(*self.keys).agg(
            ((lower_value + upper_value) / 2).alias(median_col),
            F.max(group_size).alias(count_col),
        )

    @property
    def _salted_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE, "_salt")

    def _carry(self, **slice_aggs: Column) -> DataFrame:
        """Join per-slice aggregates onto the rows of groups that were split."""
        slice_key = [_SLICE, *self.keys]
        carry_df = (
            self.sliced.where(F.col(_SLICE).isNotNull())
            .groupBy(*slice_key)
            .agg(*[expr.alias(name) for name, expr in slice_aggs.items()])
        )
        return self.sliced.join(F.broadcast(carry_df), slice_key, "left")

    def _with_slice_counts(self) -> DataFrame:
        group_window = Window.partitionBy(*self.keys)
        count = F.count("*")
        return self._carry(
            _inside=count,
            _before=F.zeroifnull(
                F.sum(count).over(_preceding_frame(group_window.orderBy(_SLICE)))
            ),
            _size=F.sum(count).over(group_window),
        )

    def _rank(self, df_with_counts: DataFrame, rank_col: str) -> DataFrame:
        # All rows in an odd-numbered slice are tied, so salting does not change their rank.
        salt = F.xxhash64(*self.rows.columns) % shuffle_width(
            df_with_counts.sparkSession
        )
        salted = df_with_counts.withColumn(
            "_salt", F.when(F.col(_SLICE) % 2 == 1, salt)
        )
        local_rank = F.rank().over(self._salted_slice.orderBy(*self.order))
        return salted.withColumn(rank_col, F.zeroifnull("_before") + local_rank)


@dataclass(frozen=True)
class Step:
    """A window function decomposed into three phases.

    ``inside`` evaluates it within one slice. ``across`` aggregates each slice and applies a window
    over those aggregates to compute the carry from other slices. ``combine`` merges the two.
    """

    inside: Callable[[WindowSpec], Column]
    across: Callable[[WindowSpec, Column], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce
    backwards: bool = False


def previous(column: str) -> Step:
    """Build a ``lag`` step for a non-null column; the result is null on a group's first row."""
    return Step(
        F.lag(column).over,
        lambda window, sort_key: F.lag(F.max_by(column, sort_key)).over(window),
    )


def lead_value(column: str) -> Step:
    """Build a ``lead`` step for a non-null column; the result is null on a group's last row."""
    return Step(
        F.lead(column).over,
        lambda window, sort_key: F.lead(F.min_by(column, sort_key)).over(window),
    )


def running_count(condition: Column) -> Step:
    """Build a step that counts matching rows up to and including the current row."""
    return Step(
        lambda window: F.count_if(condition).over(_cumulative_frame(window)),
        lambda window, _: F.sum(F.count_if(condition)).over(_preceding_frame(window)),
        lambda local_count, carry: local_count + F.zeroifnull(carry),
    )


def running_max(value: Column) -> Step:
    """Build a step for the maximum non-null value up to and including the current row."""
    return Step(
        lambda window: F.max(value).over(_cumulative_frame(window)),
        lambda window, _: F.max(F.max(value)).over(_preceding_frame(window)),
        F.greatest,
    )


def reverse_running_min(value: Column) -> Step:
    """Build a step for the minimum non-null value from the current row onwards."""
    return Step(
        lambda window: F.min(value).over(_cumulative_frame(window)),
        lambda window, _: F.min(F.min(value)).over(_preceding_frame(window)),
        F.least,
        backwards=True,
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _compute_range_boundaries(
    df: DataFrame, keys: Sequence[str], sort_key: Column
) -> tuple[DataFrame, int]:
    """Return the sorted range boundaries of each large group, and the maximum count per group.

    The boundaries are collected to the driver so that all tasks, including retries, agree on them.
    """
    spark = df.sparkSession
    num_slices = SLICES_PER_TASK * shuffle_width(spark)
    sample_fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / max(df.count(), 1))
    boundaries = (
        df.select(*keys, sort_key.alias("place"))
        .sample(sample_fraction, seed=0)
        .withColumn(
            "nth", F.row_number().over(Window.partitionBy(*keys).orderBy("place"))
        )
        .where(F.col("nth") % SAMPLES_PER_SLICE == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("place")).alias(_CUTS))
    )
    arrow_table = boundaries.toArrow()
    max_boundaries = max((len(bounds) for bounds in arrow_table[_CUTS]), default=0)
    return spark.createDataFrame(arrow_table, boundaries.schema), max_boundaries
