"""Dealer entity resolution: group the ids of one business across id and name changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim

from starload.functions.sales import row_count
from starload.functions.text import lower_ascii
from starload.operators.components import connected_components
from starload.operators.lookup import lookup_join
from starload.operators.scratch import materialize


def identity_groups(sales_df: DataFrame) -> DataFrame:
    """Group non-blank dealer ids by shared names; return each with its group's minimum id and size.

    Names are compared after trimming spaces and lowercasing ASCII letters. Each id is linked only
    to the minimum id for a name, so the edge count for a shared name is linear, not quadratic.
    """
    aliases_df = materialize(
        sales_df.filter(trim("dealer_id") != "")
        .select("dealer_id", "dealer_name")
        .distinct()
        .select("dealer_id", lower_ascii(trim("dealer_name")).alias("name"))
    )
    named_df = aliases_df.filter(col("name") != "")
    anchors_df = named_df.groupBy("name").agg(F.min("dealer_id").alias("anchor"))
    edges_df = lookup_join(named_df, anchors_df, ["name"], "inner").select(
        "dealer_id", "anchor"
    )

    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "dealer_id"
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("dealer_id").alias("group_id"), row_count("group_size")
    )
    dealers_df = aliases_df.select("dealer_id").distinct()
    return dealers_df.join(
        lookup_join(components_df, groups_df, ["component"]), "dealer_id", "left"
    ).select(
        "dealer_id",
        coalesce("group_id", "dealer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
