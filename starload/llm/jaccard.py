"""Exact Jaccard self-join on word shingles, and clustering of the resulting near-duplicates.

Documents with identical shingle sets form an equivalence class, represented by its smallest id.
Each class's set is indexed by token-combination prefixes (see ``signatures``). Sets that share a
signature are filtered by two upper bounds on their overlap, and the remaining pairs are verified.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    nvl,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from starload.llm.documents import deduplicate_by_id
from starload.llm.shingles import PARITY_WORDS, build_candidate_sets
from starload.llm.signatures import build_signature_index
from starload.operators.components import connected_components
from starload.operators.frames import with_columns_computed_once
from starload.operators.lookup import lookup_join, lookup_join_all
from starload.operators.scratch import (
    freeing_shuffles,
    materialize,
    materialize_with_metrics,
)

# Shingles that occur in more sets than these limits are indexed in pairs and triples, respectively.
CLASS_LIMITS = (16, 1024)
# Large buckets are compared in tiles of this many sets per side to spread the work across tasks.
TILE_SIDE = 1024
PROBE_GROWTH = 64
MEMBER_COLUMNS = ("doc_id", "size", "reach", "parities")


@dataclass(frozen=True)
class JaccardJoin:
    """An indexed corpus that can be queried for similar ``pairs`` or connected ``components``.

    ``classes`` holds each document's doc_id, n_shingles and class_id. ``sets`` holds the shingles
    of the classes that may have a match, and ``members`` holds their bucket assignments.
    """

    classes: DataFrame
    sets: DataFrame
    members: DataFrame
    min_percent: int

    def pairs(self) -> DataFrame:
        """Return every pair of similar classes: ids ``a`` < ``b`` and their ``jaccard`` similarity.

        A cluster of n near-duplicates may have n² / 2 pairs. To deduplicate, use ``components``.
        """
        sizes = materialize(
            self.members.groupBy("bucket").agg(count("*").alias("n_members"))
        )
        members = lookup_join(self.members, sizes, ["bucket"]).withColumn(
            "component", col("doc_id")
        )
        return self._verified(
            _cross_component_pairs(members, col("n_members"), members, col("n_members"))
        )

    def components(self) -> DataFrame:
        """Return each document's doc_id, n_shingles and component_id (its component's smallest id).

        The result equals the connected components of ``pairs``, but sets already known to be
        connected are not compared. Members are first compared with their bucket's hub (its most
        representative member), which connects a near-duplicate cluster in linear time. After that,
        only members outside the bucket's largest component continue. Each pass compares them with a
        larger sample of the bucket, until they are connected or the bucket is exhausted. A set with
        many matches therefore finds one early, and its remaining edges are never enumerated.
        """
        with freeing_shuffles(self.sets.sparkSession):
            edges = self._verified(self._meetings_with_hubs())
            labels = connected_components(edges.select("a", "b"))
            members, n_probes = self.members, PROBE_GROWTH
            while True:
                members, metrics = materialize_with_metrics(
                    _filter_unresolved_buckets(members, labels, self.min_percent),
                    members=F.max("n_members"),
                )
                edges = materialize(
                    self._verified(_probe_candidate_pairs(members, n_probes))
                )
                if not edges.isEmpty():
                    labels = _merge_components(labels, edges)
                if (metrics["members"] or 0) <= n_probes:
                    return self._with_least_ids(labels)
                members = members.filter(col("n_members") > n_probes).select(
                    "bucket", *MEMBER_COLUMNS
                )
                n_probes *= PROBE_GROWTH

    def _meetings_with_hubs(self) -> DataFrame:
        score = struct(col("reach") / col("size"), bitwise_not("doc_id"))
        hubs = self.members.groupBy("bucket").agg(
            max_by(struct(*MEMBER_COLUMNS), score).alias("other")
        )
        members = self.members.select(
            "bucket", "doc_id", struct(*MEMBER_COLUMNS).alias("one")
        )
        return lookup_join(members, materialize(hubs), ["bucket"], "inner")

    def _verified(self, meetings: DataFrame) -> DataFrame:
        """Return an edge for each (``one``, ``other``) pair that meets the similarity threshold."""
        candidates = materialize(_candidates(meetings, self.min_percent))
        candidate_ids = candidates.select(
            explode(array("a", "b")).alias("doc_id")
        ).distinct()
        sets = self.sets.select("doc_id", "shingles")
        sets = sets.join(materialize(candidate_ids), "doc_id", "left_semi")
        lookups = [(sets.toDF(side, f"{side}_set"), [side]) for side in "ab"]
        overlap = size(array_intersect("a_set", "b_set")).cast("long")
        sizes = size("a_set").cast("long") + size("b_set")
        paired = lookup_join_all(candidates, lookups, "inner")
        jaccard = col("overlap") / (col("sizes") - col("overlap"))
        return (
            with_columns_computed_once(paired, {"overlap": overlap, "sizes": sizes})
            .filter(_is_similar(col("overlap"), col("sizes"), self.min_percent))
            .select("a", "b", jaccard.alias("jaccard"))
        )

    def _with_least_ids(self, labels: DataFrame) -> DataFrame:
        min_ids = materialize(
            labels.groupBy("component").agg(F.min("node").alias("least"))
        )
        by_class = lookup_join(
            labels.toDF("class_id", "component"), min_ids, ["component"]
        )
        return lookup_join(self.classes, materialize(by_class), ["class_id"]).select(
            "doc_id", "n_shingles", coalesce("least", "class_id").alias("component_id")
        )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> JaccardJoin:
    """Index ``docs`` to find shingle sets with a Jaccard similarity of at least ``min_percent``.

    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are identified by a
    64-bit hash. A text with fewer than ``shingle_words`` words forms a single shingle. A null or
    blank text has an empty set and matches nothing. Null and duplicate ids are handled by
    ``deduplicate_by_id``. ``class_limits`` affects performance but not the result.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be 1 to 100 percent"
        )
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    with freeing_shuffles(docs.sparkSession):
        classes, sets = _group_identical_sets(
            build_candidate_sets(docs, shingle_words, min_percent)
        )
        index = materialize(
            build_signature_index(sets, min_percent, sorted(class_limits))
        )
        members = _distinct_buckets(index).join(sets.drop("shingles"), "doc_id")
        return JaccardJoin(classes, sets, materialize(members), min_percent)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster; see ``jaccard_join``."""
    docs = deduplicate_by_id(docs)
    components = jaccard_join(docs, shingle_words, min_percent).components()
    duplicates = materialize(
        components.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _group_identical_sets(all_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each document's equivalence class, and the sets of the classes that may have a match."""
    digest = struct(*(xxhash64(lit(half), "shingles").alias(half) for half in "ab"))
    all_sets = materialize(
        all_sets.withColumn("digest", when(size("shingles") > 0, digest))
    )
    comparable = all_sets.filter(isnotnull("digest"))
    class_ids = materialize(
        comparable.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    )
    classes = lookup_join(
        all_sets.select("doc_id", "size", "digest"), class_ids, ["digest"]
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("class_id", "doc_id").alias("class_id"),
    )
    sets = comparable.drop("digest").join(
        class_ids, col("doc_id") == col("class_id"), "left_semi"
    )
    return materialize(classes), materialize(sets)


def _distinct_buckets(index: DataFrame) -> DataFrame:
    """Bucket the documents that share a signature, merging buckets with identical members."""
    buckets = index.groupBy("signature").agg(
        bit_xor(xxhash64("doc_id")).alias("bucket"), count("*").alias("holders")
    )
    shared_signatures = materialize(buckets.filter(col("holders") > 1).drop("holders"))
    members = lookup_join(index, shared_signatures, ["signature"], "inner")
    return members.groupBy("bucket", "doc_id").agg(F.max("reach").alias("reach"))


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Update component labels with new edges, contracting each existing component to one node."""
    endpoints = lookup_join_all(
        edges, [(labels.toDF(side, f"{side}_label"), [side]) for side in "ab"]
    )
    merges = connected_components(
        endpoints.select(*(coalesce(f"{side}_label", side) for side in "ab"))
    )
    merged = lookup_join(labels, merges.toDF("component", "merged"), ["component"])
    return materialize(
        merges.union(merged.select("node", nvl("merged", "component"))).distinct()
    )


def _filter_unresolved_buckets(
    members: DataFrame, labels: DataFrame, percent: int
) -> DataFrame:
    """Return members of multi-component buckets, with their component and the bucket's ``largest``.

    A member is pruned if its overlap bound (``reach``) rules out even the bucket's smallest set.
    """
    labelled = members.join(labels.toDF("doc_id", "component"), "doc_id", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "doc_id"))
    )
    buckets = (
        labelled.groupBy("bucket", "component")
        .agg(count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("bucket")
        .agg(
            F.min("size").alias("least_size"),
            F.max(struct("count", "component"))["component"].alias("largest"),
            F.sum("count").alias("n_members"),
            (F.sum("count") - F.max("count")).alias("n_outsiders"),
        )
        .filter(col("n_outsiders") > 0)
    )
    can_match = _is_similar(col("reach"), col("size") + col("least_size"), percent)
    return lookup_join(labelled, materialize(buckets), ["bucket"], "inner").filter(
        can_match
    )


def _probe_candidate_pairs(members: DataFrame, n_probes: int) -> DataFrame:
    """Pair each member outside its bucket's largest component with up to about ``n_probes`` others."""
    # Sample by doc_id hash so that a member tends to probe the same sets in all of its buckets.
    sample_value = pmod(xxhash64(lit(n_probes), "doc_id"), 2**40) / 2**40
    sampled = members.filter(sample_value * col("n_members") <= n_probes)
    unmerged = members.filter(col("component") != col("largest"))
    return _cross_component_pairs(
        unmerged, col("n_outsiders"), sampled, least("n_members", lit(n_probes))
    )


def _cross_component_pairs(
    left: DataFrame, n_left: Column, right: DataFrame, n_right: Column
) -> DataFrame:
    """Return the (``one``, ``other``) pairs that share a bucket but are in different components."""
    n_tiles = {"row": ceil(n_left / TILE_SIDE), "column": ceil(n_right / TILE_SIDE)}

    def assign_tiles(
        df: DataFrame, name: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return df.select(
            "bucket",
            pmod(xxhash64("doc_id"), n_tiles[hash_axis]).alias(hash_axis),
            explode(sequence(lit(0), n_tiles[replicate_axis] - 1)).alias(
                replicate_axis
            ),
            struct(*MEMBER_COLUMNS, "component").alias(name),
        )

    left = assign_tiles(left, "one", "row", "column")
    right = assign_tiles(right, "other", "column", "row")
    pairs = left.join(right, ["bucket", "row", "column"])
    return pairs.filter(col("one.component") != col("other.component"))


def _candidates(meetings: DataFrame, percent: int) -> DataFrame:
    """Return the distinct pairs ``a`` < ``b`` that pass the reach and parity bounds on overlap."""
    left, right = col("one"), col("other")
    sizes = left["size"] + right["size"]
    ids = (left["doc_id"], right["doc_id"])
    hamming_distance = sum(
        bit_count(left["parities"][word].bitwiseXOR(right["parities"][word]))
        for word in range(PARITY_WORDS)
    )
    return (
        meetings.filter(ids[0] != ids[1])
        .filter(_is_similar(least(left["reach"], right["reach"]), sizes, percent))
        .filter(_is_similar(shiftright(sizes - hamming_distance, 1), sizes, percent))
        .select(least(*ids).alias("a"), greatest(*ids).alias("b"))
        .distinct()
    )


def _is_similar(overlap: Column, sizes: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (sizes - overlap)
