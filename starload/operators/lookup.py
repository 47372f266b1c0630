"""Skew-tolerant many-to-one joins against lookup tables of any size."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    equal_null,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starload.functions.literals import is_in_values
from starload.operators.frames import literal_frame, union_all
from starload.operators.parallel import parallel_map
from starload.operators.sizes import (
    is_simple_file_scan,
    fits_broadcast,
    fits_hash_join,
    get_shuffle_partitions,
)
from starload.schemas import INT, LONG, STRING, schema

HOT_KEY_SAMPLE_FRACTION = 0.01
# A hot key's salt buckets are sized so that this many add up to an average task's row count.
SALTS_PER_TASK = 8
MAX_IN_LIST_VALUES = 250


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on same-named columns using null-safe equality.

    A hash is prepended to the join keys so the sort compares one number instead of whole rows.
    """
    key_hash = xxhash64(*on)
    right_aliases = {name: f"_right_{name}" for name in ("_hash", *on)}
    conditions = [equal_null(name, alias) for name, alias in right_aliases.items()]
    renamed = right.withColumn("_hash", key_hash).withColumnsRenamed(right_aliases)
    joined = left.withColumn("_hash", key_hash).join(renamed, conditions, how)
    return joined.drop("_hash", *right_aliases.values())


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    A table within the session's broadcast threshold is broadcast, avoiding a shuffle. Otherwise
    both sides are shuffled and hot keys (including null) are salted: their rows are distributed
    across tasks in proportion to their frequency, and only their lookup rows are replicated.

    Detecting hot keys scans the join key columns once. If ``rows`` is expensive to compute, pass
    a cheaper DataFrame with the same keys as ``keys_from``.
    """
    return lookup_join_all(rows, [(table, on)], how, null_safe, keys_from)


def lookup_join_all(
    rows: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "left",
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``lookup_join`` to several tables in order, each on its own join keys in ``rows``."""
    shuffle_keys = [tuple(on) for table, on in lookups if not fits_broadcast(table)]
    find_hot_keys = partial(hot_keys, rows if keys_from is None else keys_from)
    hot_keys_by_join = dict(
        zip(
            shuffle_keys,
            parallel_map(rows.sparkSession, shuffle_keys, find_hot_keys),
            strict=True,
        )
    )
    if any(hot_keys_by_join.values()):
        rows = rows.withColumn("_draw", _deterministic_row_seed(rows))

    for table, on in lookups:
        # If each lookup partition fits in memory, a shuffle hash join avoids sorting the rows.
        use_hash_join = tuple(on) in hot_keys_by_join and fits_hash_join(table)
        if salt_counts := hot_keys_by_join.get(tuple(on)):
            rows, table = (
                df.drop("_pieces")
                for df in _salt_hot_keys(rows, table, on, salt_counts)
            )
            on = [*on, "_salt"]
        table = table.hint("shuffle_hash") if use_hash_join else table
        join_fn = null_safe_join if null_safe else _plain_join
        rows = join_fn(rows, table, on, how).drop("_salt")
    return rows.drop("_draw")


def classify_merge_actions(
    source: DataFrame, target: DataFrame, on: Sequence[str], action_col: str
) -> DataFrame:
    """Return the rows of both sides with their upsert action in ``action_col``, in one shuffle.

    Source rows, one per key, are ``inserted`` or ``updated``. Target rows, which may have duplicate
    keys, are ``kept`` or ``replaced``. Matching is null-safe, and hot keys are salted.

    Rows are range-partitioned by the first column of ``on``; one value may span several tasks. If
    the output table is partitioned by that column, each task writes to only one or two partitions.
    """
    key_hash = xxhash64(*on, *map(isnull, on))
    tagged_source = source.withColumns({"_key": key_hash, "_is_new": lit(True)})
    tagged_target = target.withColumns({"_key": key_hash, "_is_new": lit(False)})
    if salt_counts := not fits_broadcast(target) and hot_keys(tagged_target, ["_key"]):
        seeded_target = tagged_target.withColumn(
            "_draw", _deterministic_row_seed(target)
        )
        combined = union_all(
            _salt_hot_keys(seeded_target, tagged_source, ["_key"], salt_counts)
        )
    else:
        combined = union_all([tagged_target, tagged_source]).withColumns(
            {"_pieces": lit(1), "_salt": lit(0)}
        )

    is_source = col("_is_new")
    key_window = Window.partitionBy("_key", "_salt", *on)
    exists_in_target = ~F.min(is_source).over(key_window) | (col("_pieces") > 1)
    action = (
        when(is_source, when(exists_in_target, "updated").otherwise("inserted"))
        .when(F.max(is_source).over(key_window), "replaced")
        .otherwise("kept")
    )
    partitioned = combined.repartitionByRange(on[0], "_key", "_salt")
    classified = partitioned.withColumn(action_col, action).filter(
        ~is_source | (col("_salt") == 0)
    )
    return classified.select(*source.columns, action_col)


def hot_keys(rows: DataFrame, on: Sequence[str]) -> list[tuple[int, int]]:
    """Return (key hash, salt bucket count) for each key that would overload a task.

    Key frequencies sum to one, so there are fewer than ``SALTS_PER_TASK`` hot keys per shuffle
    partition. They are estimated from a sample, which affects partitioning but never results.
    """
    total_buckets = SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    sample = rows.select(*on).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy(xxhash64(*on).alias("hash")).count()
    num_buckets = ceil(
        col("count") * total_buckets / counts.agg(F.sum("count")).scalar()
    )
    salt_counts = counts.select("hash", num_buckets.alias("pieces")).filter(
        col("pieces") > 1
    )
    return [tuple(row) for row in salt_counts.collect()]


def pruning_filter(
    rows: DataFrame, col_name: str, listed: int = MAX_IN_LIST_VALUES
) -> Column:
    """Build a Parquet file-pruning predicate that matches a superset of the column's values.

    The smallest ``listed`` values form an IN list. If that limit is reached, all larger values
    match too.
    """
    smallest = (
        rows.select(col_name).distinct().orderBy(asc_nulls_first(col_name)).take(listed)
    )
    values = [value for (value,) in smallest if value is not None]
    condition = is_in_values(col_name, values)
    if len(values) < len(smallest):
        condition |= isnull(col_name)
    if len(smallest) == listed:
        condition |= col(col_name) > values[-1]
    return condition


def _deterministic_row_seed(rows: DataFrame) -> Column:
    """Return a per-row salting seed that is stable across task retries.

    A simple file scan can use the row position. After a shuffle, row order and floating-point
    rounding may vary, so only the partition ID and the int, long and string columns are hashed.
    """
    if is_simple_file_scan(rows):
        return monotonically_increasing_id()
    stable_cols = [
        field.name for field in rows.schema if field.dataType in (INT, LONG, STRING)
    ]
    return F.hash(spark_partition_id(), *stable_cols)


def _salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_counts: list[tuple[int, int]],
) -> tuple[DataFrame, DataFrame]:
    salt_counts_df = broadcast(
        literal_frame(rows.sparkSession, salt_counts, schema(_hot=LONG, _pieces=LONG))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(salt_counts_df, xxhash64(*on) == col("_hot"), "left").fillna(
            {"_pieces": 1}
        )
        return joined.select(*df.columns, "_pieces", salt.alias("_salt"))

    row_salt = pmod(xxhash64("_draw"), "_pieces")
    all_salts = explode(sequence(lit(0), col("_pieces") - 1))
    return with_salt(rows, row_salt), with_salt(table, all_salts)


def _plain_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(on), how)
