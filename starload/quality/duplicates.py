"""Uniqueness checks: duplicate rows per grain, conflicting names and id spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from starload.functions.sales import row_count
from starload.functions.text import lower_ascii, trim_to_null
from starload.operators.frames import aggregate_by_sorting, union_all
from starload.operators.lookup import lookup_join
from starload.operators.scratch import materialize
from starload.schemas import (
    DIM_BRANCH,
    DIM_DEALER,
    DIMENSIONS,
    GRAIN_IDS,
    DIM_MODEL,
    SALE_COLUMNS,
    Dimension,
)

NAME_COLUMNS = {
    DIM_BRANCH: "branch_name",
    DIM_DEALER: "dealer_name",
    DIM_MODEL: "product_name",
}


def find_duplicate_grains(bronze: DataFrame) -> DataFrame:
    """Return the grains that have multiple rows.

    A single distinct sale indicates exact duplicates; multiple batches indicate a rerun. Most
    grains have one row, so counting 8-byte hashes filters them out before the distinct counts.
    """
    hashed = bronze.withColumn("grain_hash", xxhash64(*GRAIN_IDS))
    duplicate_hashes = (
        hashed.groupBy("grain_hash").count().filter(col("count") > 1).drop("count")
    )
    candidates = lookup_join(
        hashed, materialize(duplicate_hashes), ["grain_hash"], "left_semi"
    )
    non_key_values = struct(*(name for name in SALE_COLUMNS if name not in GRAIN_IDS))
    return (
        candidates.groupBy(*GRAIN_IDS)
        .agg(
            row_count(),
            count_distinct(non_key_values).alias("distinct_sales"),
            count_distinct("batch_id").alias("batch_count"),
        )
        .filter(col("row_count") > 1)
    )


def find_name_conflicts(sales: DataFrame) -> DataFrame:
    """Return the ids that have multiple names, each with its most frequent name.

    Ties go to the name that sorts first.
    """

    def find_conflicts(dimension: Dimension, column: str) -> DataFrame:
        pairs = sales.select(
            col(dimension.id).alias("member_id"), col(column).alias("name")
        )
        return (
            pairs.filter(isnotnull("member_id") & isnotnull("name"))
            .groupBy("member_id", "name")
            .agg(row_count("rows"))
            .groupBy(lit(dimension.name).alias("dimension"), "member_id")
            .agg(
                row_count("name_count"),
                F.sum("rows").alias("row_count"),
                min_by("name", struct(-col("rows"), "name")).alias("top_name"),
                F.max("rows").alias("top_rows"),
            )
            .filter(col("name_count") > 1)
        )

    return union_all(
        find_conflicts(dimension, column) for dimension, column in NAME_COLUMNS.items()
    )


def find_id_variants(sales: DataFrame) -> DataFrame:
    """Return the ids that differ from their canonical form only in padding or case.

    The canonical ``usual_id`` is the most frequent spelling; ties go to the one that sorts first.
    Each variant becomes a separate dimension member, so its sales are not attributed to that id.
    """
    id_counts = union_all(
        sales.groupBy(
            lit(dim.name).alias("dimension"), col(dim.id).alias("member_id")
        ).agg(row_count())
        for dim in DIMENSIONS
    )
    normalized_id = lower_ascii(trim_to_null("member_id"))
    variants = materialize(id_counts.withColumn("tidied", normalized_id)).filter(
        isnotnull("tidied")
    )
    group_keys = ["dimension", "tidied"]
    canonical_ids = aggregate_by_sorting(
        variants,
        group_keys,
        min_by("member_id", struct(-col("row_count"), "member_id")).alias("usual_id"),
        F.max("row_count").alias("usual_rows"),
        row_count("spellings"),
    )
    return (
        lookup_join(
            variants, canonical_ids.filter(col("spellings") > 1), group_keys, "inner"
        )
        .filter(col("member_id") != col("usual_id"))
        .select(*id_counts.columns, "usual_id", "usual_rows")
    )
