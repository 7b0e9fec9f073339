"""Skew-resistant joins and window operations for data with hot keys.

Health records are skewed by design: every unidentified person and specimen is assigned to one
placeholder patient. Aggregations tolerate this thanks to partial aggregation before the shuffle.
Joins and ordered windows do not, and Spark's skew join optimization does not apply when one side
of a join comes directly from an aggregation or a window. Every helper here returns exactly the
same result as the equivalent standard operation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from wardlake.session import materialize

# A key with more rows than this is considered hot and is split across multiple tasks.
ROWS_PER_TASK = 100_000

# Limits on the size of the broadcast hot key list and on the number of tasks per key. A key cut
# from the list holds at most 1/10,000 of the rows and is processed as a regular key.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 10_000

# Maximum key counts for filtering by predicate pushdown and by broadcast join, respectively.
MAX_SCANNED_KEYS = 1_000
MAX_BROADCAST_KEYS = 1_000_000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_column``.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle, so even the
    largest group shuffles at most ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= count)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition across all shuffle partitions, for work Spark underestimates from input size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> DataFrame:
    """Return the largest keys above the per-task row limit, with the task count in ``_slices``."""
    threshold = rows_per_task or ROWS_PER_TASK
    row_count = col("count")
    slice_count = least(ceil(row_count / threshold), lit(MAX_SLICES)).cast("int")
    return (
        df.groupBy(*keys)
        .count()
        .filter(row_count > threshold)
        .orderBy(row_count.desc(), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, slice_count.alias("_slices"))
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Perform an inner, left or semi join, salting the hot keys of ``left_df``.

    Only right-side rows with a hot key are replicated, once per salt value. A row's salt is a hash
    of its values, so it is stable after executor loss; ``left_df`` should therefore include an ID.
    ``left_df`` is read twice, so materialize it first if it is expensive to compute.

    For joins with high fan-out, pass a low ``rows_per_task``. This also prevents Spark from
    broadcasting the seemingly small salted input or coalescing it back into one partition.
    """
    join_keys = list(keys)
    key_aliases = {key: f"_hot_{key}" for key in join_keys}
    hot_keys_df = broadcast(
        find_hot_keys(left_df, join_keys, rows_per_task).withColumnsRenamed(key_aliases)
    )
    # Null keys never match, but a left join would still shuffle all null-key rows to one task.
    hot_key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    salt_count = coalesce("_slices", lit(1))
    row_salt = pmod(xxhash64(*left_df.columns), salt_count).cast("int").alias("_slice")
    exploded_salts = explode(sequence(lit(0), salt_count - 1)).alias("_slice")
    salted_df = left_df.join(hot_keys_df, hot_key_conditions, "left").select(
        *left_df.columns, row_salt
    )
    replicated_df = right_df.join(hot_keys_df, hot_key_conditions, "left").select(
        *right_df.columns, exploded_salts
    )
    if rows_per_task is not None:
        salted_df = spread(salted_df, [*join_keys, "_slice"]).hint("merge")
    return salted_df.join(replicated_df, [*join_keys, "_slice"], how).drop("_slice")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to every row without shuffling a whole group into one task."""
    return salted_join(df, df.groupBy(*keys).agg(*agg_exprs), keys)


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, which should be materialized.

    Small key sets are pushed down to the scan, which skips files and pages using their statistics.
    Medium sets are broadcast to avoid a shuffle. Large sets use a regular join, where Spark handles
    skew itself because both sides are read directly from storage.
    """
    key_count = keys_df.count()
    if key_count <= MAX_SCANNED_KEYS:
        key_rows = keys_df.collect()
        for column in keys_df.columns:
            df = df.filter(
                col(column).isin(list({row[column] for row in key_rows} - {None}))
            )
        if len(keys_df.columns) == 1:
            return df
    can_broadcast = key_count <= MAX_BROADCAST_KEYS
    return df.join(
        broadcast(keys_df) if can_broadcast else keys_df, keys_df.columns, "left_semi"
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``, using null-safe equality.

    Uses the same broadcast threshold as ``semi_join_keys``.
    """
    can_broadcast = keys_df.count() <= MAX_BROADCAST_KEYS
    right_df = (broadcast(keys_df) if can_broadcast else keys_df).alias("_listed")
    join_conditions = [
        col(f"_rows.{key}").eqNullSafe(col(f"_listed.{key}")) for key in keys_df.columns
    ]
    return df.alias("_rows").join(right_df, join_conditions, "left_anti")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a narrow, materialized lookup table with one row per key.

    A small lookup table is broadcast to avoid shuffling ``df``. A large one uses a salted join.
    """
    if lookup_df.count() * len(lookup_df.columns) <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def ordered_prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, Column],
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and lead values within each group, sorted ascending by ``order_by``.

    Each ``running`` expression is summed through the current row, and each ``following`` expression
    is taken from the next row. These expressions and the keys must not be null. A regular group
    uses a single window partition. A hot group is range-partitioned on ``order_by``; each range is
    computed independently and then adjusted using one summary row per range.
    """
    keys = list(keys)
    following = following or {}

    def add_window_columns(
        input_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {
            name: F.sum(expr).over(running_window) for name, expr in running.items()
        }
        leads = {name: lead(expr).over(window) for name, expr in following.items()}
        return input_df.withColumns({**sums, **leads})

    hot_keys_df = materialize(find_hot_keys(df, keys))
    range_count = sum(
        slice_count for (slice_count,) in hot_keys_df.select("_slices").collect()
    )
    if not range_count:
        return add_window_columns(df, keys)

    # Range boundaries are sampled, so materialize the result for both uses to see the same ranges.
    hot_keys_df = broadcast(hot_keys_df.select(*keys))
    partitioned_df = materialize(
        df.join(hot_keys_df, keys, "left_semi")
        .repartitionByRange(min(range_count, MAX_SLICES), *keys, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    range_keys = [*keys, "_range"]
    offsets_df = _compute_range_offsets(
        partitioned_df, keys, order_by, running, following
    )
    adjusted_columns = {
        **{name: col(name) + coalesce(f"_{name}", lit(0)) for name in running},
        **{name: coalesce(name, f"_{name}") for name in following},
    }
    regular_df = add_window_columns(
        df.join(hot_keys_df, keys, "left_anti").select(*df.columns), keys
    )
    skewed_df = (
        add_window_columns(partitioned_df, range_keys)
        .join(offsets_df, range_keys)
        .withColumns(adjusted_columns)
    )
    return regular_df.unionByName(skewed_df.select(*regular_df.columns))


def _compute_range_offsets(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, Column],
    following: Mapping[str, Column],
) -> DataFrame:
    """For each range in a group, return the prior ranges' sums and the next range's first values."""
    range_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    range_summaries = partitioned_df.groupBy(*keys, "_range").agg(
        *(F.sum(expr).alias(name) for name, expr in running.items()),
        *(
            min_by(expr, struct(*order_by)).alias(name)
            for name, expr in following.items()
        ),
    )
    return range_summaries.select(
        *keys,
        "_range",
        *(F.sum(name).over(preceding_window).alias(f"_{name}") for name in running),
        *(lead(name).over(range_window).alias(f"_{name}") for name in following),
    )
