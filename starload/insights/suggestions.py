"""Recommend new models to each dealer based on sales by dealers that carry the same makes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from starload.functions.sales import model_category, row_count
from starload.operators.lookup import lookup_join
from starload.operators.ordering import with_row_number
from starload.operators.scratch import materialize

NUM_SUGGESTIONS = 5
# Pseudo-count of sales added to every dealer, following the market-wide distribution, so that
# dealers with little history fall back to popular models.
MARKET_PRIOR_SALES = 1.0
# Subtracted from each dealer's sales per make to discount one-off sales of makes it does not carry.
NOISE_SALES = 0.7


def suggest_models(history: DataFrame, top_k: int = NUM_SUGGESTIONS) -> DataFrame:
    """Rank the ``top_k`` highest-scoring models that each dealer in ``history`` has not yet sold.

    A model's score is the dealer's sales of its make times the model's share among all dealers of
    that make. The ranking within a make is the same for every dealer, so if a dealer has sold n of
    its models, the best unsold ones are in the top n + top_k. Only those are scored, so the cost
    scales with the sales history rather than with the cross join of dealers and models.
    """
    sales = history.filter(col("units_sold") > 0).dropna(
        subset=["dealer_id", "model_id"]
    )
    dealer_models = materialize(
        sales.groupBy("dealer_id", "model_id").agg(row_count("sales"))
    )
    models = _rank_models(sales, dealer_models)

    make_weights = materialize(
        lookup_join(dealer_models, models.select("model_id", "make"), ["model_id"])
        .groupBy("dealer_id", "make")
        .agg(row_count("models_sold"), (F.sum("sales") - NOISE_SALES).alias("weight"))
    )
    market_weights = make_weights.groupBy("dealer_id").agg(
        F.sum("models_sold").alias("models_sold"),
        lit(MARKET_PRIOR_SALES).alias("weight"),
    )
    make_ranking = models.select("make", "model_id", "make_rank", "make_share")
    market_ranking = models.select("model_id", "market_rank", "market_share")
    candidates = _candidates(make_weights, make_ranking, "make", top_k).unionByName(
        _candidates(market_weights, market_ranking, "market", top_k)
    )

    score_window = Window.partitionBy("dealer_id").orderBy(desc("score"), "model_id")
    return (
        candidates.groupBy("dealer_id", "model_id")
        .agg(F.max("score").alias("score"))
        .join(dealer_models, ["dealer_id", "model_id"], "left_anti")
        .select("dealer_id", row_number().over(score_window).alias("place"), "model_id")
        .filter(col("place") <= top_k)
    )


def _rank_models(sales: DataFrame, dealer_models: DataFrame) -> DataFrame:
    """Return each model's most frequent make and its make/market rank and share by dealer count."""
    make_frequency = when(isnotnull("product_name"), struct("count", "product_name"))
    make = coalesce(F.max(make_frequency)["product_name"], model_category()).alias(
        "make"
    )
    makes = (
        sales.groupBy("model_id", "product_name").count().groupBy("model_id").agg(make)
    )
    models = (
        dealer_models.groupBy("model_id")
        .agg(row_count("dealers"))
        .join(makes, "model_id")
    )

    dealer_count = col("dealers")
    make_window = Window.partitionBy("make")
    popularity_order = [dealer_count.desc(), "model_id"]
    metrics = {
        "market_share": dealer_count / dealer_models.agg(count("*")).scalar(),
        "make_rank": row_number()
        .over(make_window.orderBy(*popularity_order))
        .cast("long"),
        "make_share": dealer_count / F.sum(dealer_count).over(make_window),
    }
    return materialize(
        with_row_number(models, popularity_order, "market_rank").withColumns(metrics)
    )


def _candidates(
    dealer_weights: DataFrame, ranking: DataFrame, scope: str, top_k: int
) -> DataFrame:
    """Score enough top-ranked models per dealer to include ``top_k`` that it has not sold."""
    ranks = explode(sequence(lit(1), col("models_sold") + top_k))
    dealer_ranks = dealer_weights.withColumn(f"{scope}_rank", ranks)
    candidates = lookup_join(
        dealer_ranks,
        ranking,
        [c for c in ranking.columns if c in dealer_ranks.columns],
        "inner",
    )
    score = col("weight") * col(f"{scope}_share")
    return candidates.select("dealer_id", "model_id", score.alias("score"))
