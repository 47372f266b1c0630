"""Tests for the skew-resistant operators against simple reference implementations."""

import random
from collections import Counter
from itertools import accumulate, pairwise
from statistics import median_low
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    equal_null,
    sort_array,
    spark_partition_id,
    when,
)

from starload.operators import frames, lookup, median
from starload.operators.components import connected_components
from starload.operators.matching import matching, not_matching
from starload.operators.ordering import (
    with_descending_rank,
    with_row_number,
    with_running_total,
)
from starload.operators.parallel import run_in_parallel
from starload.operators.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_path,
)
from starload.operators.sizes import is_simple_file_scan
from tests.support import (
    track_result_bytes,
    make_df,
    sort_rows,
    get_physical_plan,
    values,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows with skewed keys: a third are 0, a sixth are null and the rest are uniform."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 > 1, col("id") % 997)
    return spark.range(0, 60_000, 1, 24).select(key.alias("key"))


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(key, f"label {key}") for key in [None, *range(0, 997, 2)]]
    return materialize(make_df(spark, rows, "key long, label string"))


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(
    skewed, labels, no_broadcast, how, null_safe
):
    lookup_df = labels.withColumnRenamed("key", "other")
    condition = equal_null("key", "other") if null_safe else col("key") == col("other")
    expected_df = skewed.join(lookup_df, condition, how).drop("other")
    joined_df = lookup.lookup_join(skewed, labels, ["key"], how, null_safe)
    assert joined_df.columns == expected_df.columns
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_salted_lookup_spreads_hot_key_across_partitions(
    skewed, labels, no_broadcast, many_partitions
):
    joined_df = lookup.lookup_join(skewed, labels, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert max(values(joined_df.groupBy("task").count(), "count")) < 60_000 / 4


def test_chained_lookups_avoid_skew_from_duplicates_in_one_file(
    skewed, labels, no_broadcast, many_partitions
):
    df = materialize(skewed.withColumn("other", col("key")).coalesce(1))
    lookups = [(labels, ["key"]), (labels.toDF("other", "other_label"), ["other"])]
    joined_df = lookup.lookup_join_all(df, lookups).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = values(
        joined_df.filter("label <=> other_label").groupBy("task").count(), "count"
    )
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 4


def test_is_simple_file_scan_is_false_after_shuffle(labels):
    assert is_simple_file_scan(labels.union(labels).filter("key > 0").select("label"))
    for shuffled_df in (
        labels.distinct(),
        labels.repartition(2),
        labels.join(labels, "key"),
    ):
        assert not is_simple_file_scan(shuffled_df.select("key"))


def test_small_lookup_table_is_broadcast_without_shuffle(skewed, labels):
    plan = get_physical_plan(lookup.lookup_join(skewed, labels, ["key"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("sieve_words", [1, 2**21])
def test_matching_is_exact_regardless_of_bloom_filter_saturation(
    skewed, labels, no_broadcast, sieve_words
):
    keys_df = labels.select("key")
    all_keys = values(skewed)
    lookup_keys = set(values(keys_df))
    with patch("starload.operators.matching.SIEVE_WORDS", sieve_words):
        assert values(matching(skewed, keys_df)) == [
            key for key in all_keys if key in lookup_keys
        ]
        assert values(not_matching(skewed, keys_df)) == [
            key for key in all_keys if key not in lookup_keys
        ]


@pytest.mark.parametrize(
    ("pick", "expected", "sieves"),
    [(matching, range(500), 1), (not_matching, range(-500, 0), 2)],
)
def test_matching_keeps_driver_result_size_close_to_bloom_filter_size(
    spark, no_broadcast, pick, expected, sieves
):
    df = spark.range(-500, 500, 1, 2)
    keys_df = spark.range(0, 1_000_000, 1, 2)
    num_words = 2**18
    with patch(
        "starload.operators.matching.SIEVE_WORDS", num_words
    ), track_result_bytes(spark) as result_bytes:
        assert values(pick(df, keys_df)) == list(expected)
    assert 0 < sum(result_bytes) < 1.25 * sieves * 8 * num_words


@pytest.mark.parametrize("wanted", [[], [None], [5, 1], [None, 0, 2, 4, 6, 8]])
def test_pruning_filter_has_no_false_negatives(spark, wanted):
    condition = lookup.pruning_filter(
        make_df(spark, zip(wanted), "n int"), "n", listed=3
    )
    matched = values(make_df(spark, zip([None, *range(10)]), "n int").filter(condition))
    assert set(wanted) <= set(matched) and len(matched) < 11


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_partitions):
    ids = [f"m{i}" for i in random.Random(0).sample(range(5_000), 500)]
    numbered_df = with_row_number(
        make_df(spark, zip(ids), "id string"), ["id"], "number"
    )
    assert values(numbered_df, "number", "id") == list(enumerate(sorted(ids), start=1))


def test_tied_rows_share_rank_across_range_partitions(spark, many_partitions):
    amounts = [7] * 100 + [None, None, *range(-20, 40)]
    df = make_df(spark, enumerate(amounts), "key int, amount long")
    non_null_amounts = [amount for amount in amounts if amount is not None]
    expected = [
        a if a is None else 1 + sum(b > a for b in non_null_amounts) for a in amounts
    ]
    ranked_df = with_descending_rank(df, "amount", "key", "rank")
    assert values(ranked_df, "key", "rank") == list(enumerate(expected))


def test_running_total_skips_nulls_and_is_null_before_first_value(
    spark, many_partitions
):
    amounts = [5, -5, *[None] * 40, *range(30)]
    df = make_df(spark, enumerate([None] * 30 + amounts), "key int, amount long")
    totals = [None] * 30 + list(accumulate(amount or 0 for amount in amounts))
    result_df = with_running_total(df, ["key"], col("amount"), "so_far")
    assert values(result_df, "key", "so_far") == list(enumerate(totals))
    assert set(values(result_df, "grand_total")) == {totals[-1]}


def test_median_is_exact_after_many_passes(spark, monkeypatch):
    monkeypatch.setattr(median, "BINS_PER_BRACKET", 8)
    rng = random.Random(0)
    groups = {
        "close": [1000 + rng.random() for _ in range(2_000)],
        "wide": [10.0 ** rng.randint(-9, 18) for _ in range(101)],
        "tied": [3.0] * 50 + [3.0000001] * 50,
        "single": [2.5],
    }
    rows = [(name, value) for name, group in groups.items() for value in group]
    medians_df = median.lower_median(
        make_df(spark, rows, "name string, x double"), "name", "x", "m"
    )
    assert dict(values(medians_df)) == {
        name: median_low(group) for name, group in groups.items()
    }


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    star = range(1_000, 1_500)
    edges = [*pairwise(chain), *((star[-1], leaf) for leaf in star), (-1, -2), (-2, -1)]
    components_df = connected_components(make_df(spark, edges, "a int, b int"))
    groups_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert values(groups_df, "nodes") == [[-2, -1], sorted(chain), list(star)]


def test_repeat_rows_produces_exact_counts_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(frames, "COPIES_PER_RUN", 10)
    counts = {"a": 1, "b": 10, "c": 11, "d": 30, None: 47}
    repeated_df = frames.repeat_rows(
        make_df(spark, counts.items(), "name string, n long"), "n"
    )
    assert Counter(values(repeated_df)) == counts


def test_row_comparisons_distinguish_null_positions(spark):
    schema = "a string, b string"
    left_df = make_df(spark, [("x", None)] * 3 + [(None, "x")] * 2, schema)
    right_df = make_df(spark, [("x", None), ("y", "y")], schema)
    expected_diff = sort_rows([("x", None, 2), (None, "x", 2), ("y", "y", -1)])
    assert values(frames.diff_row_counts(left_df, right_df, "n")) == expected_diff
    assert values(frames.find_new_rows(left_df, right_df)) == [(None, "x")]
    assert (
        values(lookup.null_safe_join(left_df, right_df, ["a", "b"], "inner"))
        == [("x", None)] * 3
    )


def test_metrics_are_reported_for_empty_join(spark):
    empty_df = spark.range(10).join(spark.range(10).filter("id > 10").distinct(), "id")
    assert materialize_with_metrics(empty_df, top=F.max("id"))[1] == {
        "rows": 0,
        "top": None,
    }


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    with patch.object(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get):
        assert scratch_path(spark, "rows").startswith(f"file:{tmp_path}/")


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with patch.object(spark.conf, "get", {}.get), pytest.raises(
        RuntimeError, match="checkpoint"
    ):
        scratch_path(spark, "rows")


def test_run_in_parallel_waits_for_other_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
