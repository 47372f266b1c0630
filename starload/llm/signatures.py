"""Prefix filtering with token combinations (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, SIGMOD 2016).

Each set's tokens are sorted by ascending frequency, and a prefix is indexed. A rare token is
selective enough to be a signature by itself. Frequent tokens are indexed in pairs and very frequent
ones in triples, and the prefix is extended to compensate. To keep the number of combinations
linear, each frequency class is partitioned into groups, and tokens are only combined within a group.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, struct

from starload.llm.ragged import Batches, Ragged, balanced_slices
from starload.operators.lookup import lookup_join
from starload.operators.scratch import materialize

TOKENS_PER_BLOCK = 2**18


def build_signature_index(
    sets: DataFrame, min_percent: int, class_limits: Sequence[int]
) -> DataFrame:
    """Return a (signature, doc_id, reach) row per signature of ``sets`` (doc_id, size, shingles).

    A token whose document frequency exceeds ``k`` of the ascending ``class_limits`` is indexed in
    combination with ``k`` others. Tokens unique to one set come first in its prefix, but do not
    need to be indexed.
    """
    doc_tokens = sets.select("doc_id", "size", explode("shingles").alias("token"))
    frequencies = materialize(
        doc_tokens.groupBy("token").count().filter(col("count") > 1)
    )
    shared_tokens = (
        lookup_join(doc_tokens, frequencies, ["token"], "inner")
        # A set's tokens now span many partitions, so partial aggregation won't shrink the shuffle.
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(collect_list(struct("count", "token")).alias("tokens"))
    )
    generate = partial(
        _generate_signatures, min_percent=min_percent, class_limits=class_limits
    )
    return shared_tokens.mapInArrow(generate, "signature long, doc_id long, reach long")


def prefix_signatures(
    tokens: Sequence[int],
    token_classes: Sequence[int],
    num_groups: int,
    required_overlap: int,
) -> Iterator[tuple[int, int]]:
    """Yield (signature, reach) pairs for the prefix of the sorted ``tokens``.

    A token of class ``k`` is combined with ``k`` others. The reach is the maximum possible overlap
    with a set that shares no earlier signature. It drops by one whenever a token completes a
    combination, since such a set must lack one more token. The prefix ends once the reach falls
    below ``required_overlap``. If ``num_groups`` is 0, every token is its own signature.
    """
    reach = len(tokens)
    seen_by_group = defaultdict(list)
    for token, token_class in zip(tokens, token_classes):
        if reach < required_overlap:
            return
        if token_class and num_groups:
            group = seen_by_group[token_class, token % num_groups]
            signatures = [
                reduce(xor, others, token)
                for others in combinations(group, token_class)
            ]
            group.append(token)
        else:
            signatures = [token]
        for signature in signatures:
            yield signature, reach
        reach -= bool(signatures)


def group_counts(size: int, min_percent: int, classes: int) -> set[int]:
    """Return the group counts to index a set with, given the number of frequent ``classes``.

    Two sets are matched using the group count for the smaller set's size, rounded down to a power
    of two. That count is low enough to guarantee that their shared tokens complete a combination.
    """
    max_uncombined_per_group = max(classes * (classes + 1) // 2, 1)
    counts = set()
    for exponent in range(
        min_overlap(size, min_percent).bit_length() - 1, size.bit_length()
    ):
        overlap = min_overlap(2**exponent, min_percent)
        counts.add(
            min(2**exponent - overlap + 1, (overlap - 1) // max_uncombined_per_group)
        )
    return counts


def min_overlap(size: int, min_percent: int) -> int:
    """Return the minimum number of tokens a set of this size shares with any similar set."""
    return -(-size * min_percent // 100)


def _generate_signatures(
    batches: Batches, min_percent: int, class_limits: Sequence[int]
) -> Batches:
    def compute_signatures(size: int, shared_tokens: pa.StructArray) -> dict[int, int]:
        counts, tokens = (
            shared_tokens.field(name).to_numpy() for name in ("count", "token")
        )
        order = np.lexsort((tokens, counts))
        tokens_and_classes = (
            tokens[order].tolist(),
            np.searchsorted(class_limits, counts[order]).tolist(),
        )
        overlap = min_overlap(size, min_percent)
        reach_by_signature = {}
        for num_groups in group_counts(size, min_percent, len(class_limits)):
            for signature, reach in prefix_signatures(
                *tokens_and_classes, num_groups, overlap
            ):
                reach_by_signature[signature] = max(
                    reach, reach_by_signature.get(signature, 0)
                )
        return reach_by_signature

    for batch in batches:
        for rows in balanced_slices(batch["size"].to_numpy(), TOKENS_PER_BLOCK):
            block = zip(batch["size"][rows].to_pylist(), batch["tokens"][rows])
            reach_maps = [
                compute_signatures(size, tokens.values) for size, tokens in block
            ]
            signatures = Ragged.of_rows(reach_maps, np.int64)
            yield pa.record_batch(
                {
                    "signature": signatures.values,
                    "doc_id": batch["doc_id"][rows].take(signatures.row_numbers()),
                    "reach": Ragged.of_rows(
                        [m.values() for m in reach_maps], np.int64
                    ).values,
                }
            )
