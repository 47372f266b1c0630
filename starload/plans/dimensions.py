"""SCD Type 1 dimensions: surrogate keys are stable and attributes are overwritten."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starload.checks import CheckFailed, require_equal
from starload.operators.frames import aggregate_by_sorting, union_all
from starload.operators.lookup import lookup_join
from starload.operators.ordering import with_row_number
from starload.operators.parallel import parallel_map, run_in_parallel
from starload.operators.scratch import materialize_with_metrics
from starload.operators.sizes import fits_broadcast
from starload.operators.star import Dimensions
from starload.schemas import DIMENSIONS, STRING, Dimension
from starload.tables.backlog import find_backlog
from starload.tables.lake import Lake


def refresh_dimensions(lake: Lake) -> None:
    """Merge silver into all four dimensions in parallel. Raises if any merge fails."""
    parallel_map(
        lake.spark, DIMENSIONS, lambda dimension: refresh_dimension(lake, dimension)
    )


def refresh_dimension(lake: Lake, dimension: Dimension) -> None:
    """Merge unprocessed silver rows into the dimension, creating its table if needed."""
    table = lake.dimensions[dimension]
    if backlog := find_backlog(lake.silver, table, "silver_version"):
        members = extract_members(backlog.rows, dimension)
        merge_members(
            lake, dimension, members, not backlog.is_everything, **backlog.notes
        )


def extract_members(
    sales: DataFrame, dimension: Dimension, newest_by: str = "date_id"
) -> DataFrame:
    """Deduplicate silver rows to one member per non-null natural key, with its current attribute.

    For dimensions whose names can change, select the non-null name with the greatest ``newest_by``,
    breaking ties by the greatest name. That pair is kept with the member for comparison with later
    incremental batches.
    """
    sales = sales.filter(isnotnull(dimension.id))
    if not dimension.is_renamed:
        return sales.select(dimension.id, *dimension.attributes).distinct()

    name_col = dimension.attribute
    latest_col = f"newest_by_{newest_by}"
    candidate = when(isnotnull(name_col), struct(newest_by, name_col))
    latest_names = aggregate_by_sorting(
        sales, [dimension.id], F.max(candidate).alias(latest_col)
    )
    return latest_names.select(dimension.id, f"{latest_col}.{name_col}", latest_col)


def get_max_surrogate_key(dimension: Dimension, *dfs: DataFrame) -> int:
    """Return the dimension's maximum surrogate key across the DataFrames, or 0 if there is none."""
    keys = union_all(df.select(dimension.key) for df in dfs)
    max_row = keys.dropna().orderBy(desc(dimension.key)).first()
    return 0 if max_row is None else max_row[0]


def assign_new_member_keys(
    members: DataFrame, existing: DataFrame, dimension: Dimension, last_key: int
) -> DataFrame:
    """Return the new members with surrogate keys assigned after ``last_key`` in natural key order.

    Keys are contiguous and deterministic across runs and clusters.
    """
    return _assign_surrogate_keys(
        _find_new_members(members, existing, dimension), dimension, last_key
    )


def merge_members(
    lake: Lake,
    dimension: Dimension,
    members: DataFrame,
    is_portion: bool = False,
    **notes: Any,
) -> None:
    """Upsert members into the dimension, leaving all other rows unchanged.

    A missing table indicates an initial load. For an incremental batch (``is_portion``), an existing
    name is overwritten only by a newer one, so merging batches in any order gives the same result
    as a full load. Existing rows are rewritten only if at least one has changed.
    """
    table = lake.dimensions[dimension]
    key = dimension.key

    def find_changes() -> tuple[DataFrame, dict]:
        resolved = _resolve_latest_names(lake, dimension, members, is_portion)
        changes = _detect_changes(
            resolved, table.read(), dimension, is_portion and dimension.is_renamed
        )
        return materialize_with_metrics(changes, updated=F.count(key))

    (changes, counts), last_key = run_in_parallel(
        lake.spark, find_changes, lambda: _get_last_assigned_key(lake, dimension)
    )
    metrics = {
        "updated": counts["updated"],
        "inserted": counts["rows"] - counts["updated"],
    }
    notes |= {"last_key": last_key + metrics["inserted"], "figures": metrics}
    if table.exists and not counts["rows"]:
        table.commit([], **notes)
        return

    rows = _assign_surrogate_keys(
        changes.filter(isnull(key)).drop(key), dimension, last_key, metrics["inserted"]
    )
    parts_to_rewrite = table.parts() if metrics["updated"] else table.progress.adopted
    if parts_to_rewrite:
        updated = changes.filter(isnotnull(key))
        rows = union_all(
            [
                table.read(parts_to_rewrite).join(updated, key, "left_anti"),
                updated,
                rows,
            ]
        )
    has_new_key = col(key).between(last_key + 1, notes["last_key"])
    staged = table.stage(rows, {"new_keys": count_if(has_new_key)})
    require_equal(
        f"new {dimension.name} keys", staged.figures["new_keys"], metrics["inserted"]
    )
    table.commit([staged], parts_to_rewrite, **notes)


def describe_merge(
    before: DataFrame, after: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the merged dimension with each row's previous ``stored_key`` and merge ``outcome``."""
    attribute = col(dimension.attribute or dimension.id)
    previous = before.select(
        col(dimension.key).alias("stored_key"), attribute.alias("earlier")
    )
    outcome = (
        when(isnull("stored_key"), "inserted")
        .when(equal_null(attribute, "earlier"), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(previous, col(dimension.key) == col("stored_key"), "left")
    return joined.select(*after.columns, "stored_key", outcome.alias("outcome"))


def preview_changes(silver: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Classify each (id, attribute) pair in silver as new, changed or same, without merging it."""
    previews = []
    for dimension, members in dimensions.items():
        pairs = silver.select(dimension.id, *dimension.attributes).distinct()
        existing = to_common_schema(members, dimension).withColumnsRenamed(
            {"surrogate_key": "stored_key", "attribute": "stored_attribute"}
        )
        previews.append(
            lookup_join(
                to_common_schema(pairs, dimension),
                existing.select("member_id", "stored_key", "stored_attribute"),
                ["member_id"],
                keys_from=silver.select(col(dimension.id).alias("member_id")),
            )
        )
    status = (
        when(isnull("stored_key"), "new")
        .when(equal_null("attribute", "stored_attribute"), "same")
        .otherwise("changed")
    )
    columns = ["dimension", "member_id", "attribute", "stored_key", "stored_attribute"]
    return union_all(previews).select(*columns, status.alias("status"))


def to_common_schema(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Project members onto a schema shared by all dimensions so they can be unioned."""
    has_attribute = dimension.attribute in members.columns
    attribute = col(dimension.attribute) if has_attribute else lit(None).cast(STRING)
    key_cols = (
        [col(dimension.key).alias("surrogate_key")]
        if dimension.key in members.columns
        else []
    )
    return members.select(
        lit(dimension.name).alias("dimension"),
        col(dimension.id).alias("member_id"),
        attribute.alias("attribute"),
        *key_cols,
    )


def _resolve_latest_names(
    lake: Lake, dimension: Dimension, members: DataFrame, is_portion: bool
) -> DataFrame:
    """Return each incoming member's latest name, taking earlier incremental batches into account.

    The latest (ordering value, name) pairs are kept in a state table. Replaying a batch is idempotent.
    """
    if not dimension.is_renamed:
        return members
    (latest_col,) = members.drop(*dimension.schema.names).columns
    candidates = members.select(dimension.id, latest_col, lit(True).alias("is_present"))
    state_table = lake.table(
        f"state/{dimension.name}_{latest_col}", candidates.schema.toNullable()
    )
    if is_portion and state_table.exists:
        previous = state_table.read().withColumn("is_present", lit(False))
        max_exprs = [F.max(name).alias(name) for name in (latest_col, "is_present")]
        candidates = aggregate_by_sorting(
            candidates.union(previous), [dimension.id], *max_exprs
        )
    latest_names = state_table.replace(candidates).filter("is_present")
    return latest_names.select(dimension.id, f"{latest_col}.{dimension.attribute}")


def _detect_changes(
    members: DataFrame,
    existing: DataFrame,
    dimension: Dimension,
    ignore_null_updates: bool,
) -> DataFrame:
    """Return the rows to insert, with a null surrogate key, and to update, with their new values."""
    new_members = _find_new_members(members, existing, dimension)
    if dimension.attribute is None:
        return union_all([existing.limit(0), new_members])
    before = existing.withColumnRenamed(dimension.attribute, "before")
    incoming = members.dropna() if ignore_null_updates else members
    joined = lookup_join(before, incoming, [dimension.id], "inner")
    changed = joined.filter(~equal_null(dimension.attribute, "before")).drop("before")
    return union_all([changed, new_members])


def _find_new_members(
    members: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Anti-join members against existing ids. Ids that need a shuffle are deduplicated to avoid skew."""
    ids = existing.select(dimension.id)
    return members.join(
        ids if fits_broadcast(ids) else ids.distinct(), dimension.id, "left_anti"
    )


def _assign_surrogate_keys(
    new_members: DataFrame,
    dimension: Dimension,
    last_key: int,
    count: int | None = None,
) -> DataFrame:
    numbered = with_row_number(new_members, [dimension.id], dimension.key, count)
    return numbered.select(
        (col(dimension.key) + last_key).alias(dimension.key), *new_members.columns
    )


def _get_last_assigned_key(lake: Lake, dimension: Dimension) -> int:
    """Return the highest surrogate key ever assigned.

    The key is tracked in table metadata, so only adopted tables are scanned and validated. An adopted
    fact table may contain orphaned keys; reusing one would attribute its rows to a new member.
    """
    table = lake.dimensions[dimension]
    key = dimension.key
    if "last_key" in table.notes or not (table.exists or lake.fact.exists):
        return table.notes.get("last_key", 0)
    dimension_keys = (
        table.read().groupBy(key).agg((F.count(key) != 1).alias("is_faulty"))
    )
    fact_keys = lake.fact.read().select(key, lit(False)).dropna()
    top_row = (
        dimension_keys.union(fact_keys).orderBy(desc("is_faulty"), desc(key)).first()
    )
    if top_row and top_row.is_faulty:
        raise CheckFailed(
            f"the {dimension.name} keys must be distinct and not null: {top_row[key]}"
        )
    return top_row[key] if top_row else 0
