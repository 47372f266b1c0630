"""Test items of a benchmark that have leaked into documents: whole or in part, edited or not."""

import logging
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, arrow_udf, col, inline, pmod, xxhash64
from pyspark.sql.types import BooleanType

from starload.llm.edit_distance import PatternMatcher
from starload.llm.ragged import column_blocks
from starload.operators.frames import empty_frame, union_all
from starload.operators.scratch import materialize, materialize_with_metrics
from starload.schemas import INT, LONG, schema

# Where no space parts the words, they are taken to be two characters long in Chinese and Japanese,
# and five in Thai, Lao, Tibetan, Burmese and Khmer.
_CJK_CHARS = r"\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_SOUTHEAST_ASIAN_CHARS = r"\u0e00-\u109f\u1780-\u17ff"
_WORD_PATTERN = re.compile(
    f"[{_CJK_CHARS}]{{1,2}}|[{_SOUTHEAST_ASIAN_CHARS}]{{1,5}}|[^ {_CJK_CHARS}{_SOUTHEAST_ASIAN_CHARS}]+"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchConfig:
    """When an item counts as found. Case and the kind and amount of white space never matter.

    An item is looked for as a whole, and by every passage of ``passage_words`` words in it, which
    takes in further words until it has ``min_chars`` characters. In each, ``edit_percent`` of its
    own characters may be inserted, deleted or replaced.

    An item of fewer than ``min_chars`` characters must occur without edits. If it also has fewer
    than ``min_words`` words it is *trivial*: "the" or "not sure" is found, but proves no leak.

    The items are broadcast in blocks that come to about ``block_chars`` with their passages, and
    the documents are read once per block.
    """

    edit_percent: int = 10
    min_chars: int = 20
    block_chars: int = 2_000_000
    passage_words: int = 13
    min_words: int = 3

    def __post_init__(self) -> None:
        sizes = self.min_chars, self.block_chars, self.passage_words, self.min_words
        if not 0 <= self.edit_percent < 100 or min(sizes) < 1:
            raise ValueError("edit_percent must be 0 to 99, and the sizes positive")


def find_items(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """A row (doc_id, item_id, edits, trivial) for each of ``items`` (item_id, text) in each text.

    ``edits`` is the least distance between the whole item and any part of the text, or that of the
    closest passage if only passages are found. Null and blank texts, of either table, match
    nothing. A repeated item counts once, while each row of ``docs`` is judged by itself, whatever
    its id. The documents are never shuffled.
    """
    found = [
        docs.select("doc_id", inline(hits)) for hits in _hits_by_block(items, matching)
    ]
    columns = schema(
        docs.select("doc_id").schema, item_id=LONG, edits=INT, trivial=BooleanType()
    )
    return union_all([empty_frame(docs.sparkSession, columns), *found])


def find_leaks(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows (doc_id, item_id, edits) of ``find_items`` whose item is not trivial."""
    return find_items(docs, items, matching).filter(~col("trivial")).drop("trivial")


def drop_leaks(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` finds nothing."""
    for number, hits in enumerate(_hits_by_block(items, matching)):
        is_clean = ~array_contains(hits["trivial"], False)
        # Filters that follow each other would run together, and a task would hold all their blocks.
        docs = (materialize(docs) if number else docs).filter(is_clean)
    return docs


def _hits_by_block(items: DataFrame, matching: MatchConfig) -> Iterator[Column]:
    """For each block of items, a column that lists those in the ``text``."""
    distinct = (
        items.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    items, total = materialize_with_metrics(distinct, chars=F.sum(F.length("text")))
    # A word is part of its item, and of as many passages as these have words.
    blocks = -(
        -(total["chars"] or 0) * (1 + matching.passage_words) // matching.block_chars
    )
    for number in range(blocks):
        rows = items.filter(
            pmod(xxhash64("item_id", "text"), blocks) == number
        ).collect()
        block = [(item_id, _normalize_text(text)) for item_id, text in rows]
        block = [
            (item_id, text, _is_trivial(text, matching))
            for item_id, text in block
            if text
        ]
        if trivial := [item_id for item_id, _, is_trivial in block if is_trivial]:
            log.warning("the items %s are too short to prove a leak", trivial)
        if block:
            shared = items.sparkSession.sparkContext.broadcast({"items": block})
            yield _build_hits_column(shared, matching)


def _build_hits_column(shared: Broadcast, matching: MatchConfig) -> Column:
    lists = pa.list_(
        pa.struct({"item_id": pa.int64(), "edits": pa.int32(), "trivial": pa.bool_()})
    )

    @arrow_udf("array<struct<item_id: long, edits: int, trivial: boolean>>")
    def find_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        state = shared.value
        ids, items, trivial = zip(*state["items"])
        if "matcher" not in state:
            state["matcher"] = _ItemMatcher(items, matching)
        for texts in column_blocks(batches):
            found = state["matcher"].find(
                list(map(_normalize_text, texts.to_texts().to_pylist()))
            )
            named = [
                [(ids[n], edits, trivial[n]) for n, edits in one.items()]
                for one in found
            ]
            yield pa.array(named, lists)

    return find_hits("text")


class _ItemMatcher:
    """Finds normalized ``items`` by their whole texts and by their passages."""

    def __init__(self, items: Sequence[str], matching: MatchConfig) -> None:
        patterns, self._owners = list(items), list(range(len(items)))
        for number, item in enumerate(items):
            passages = sorted(set(_iter_passages(item, matching)) - {item})
            patterns += passages
            self._owners += [number] * len(passages)
        budgets = [
            length * matching.edit_percent // 100 if length >= matching.min_chars else 0
            for length in map(len, patterns)
        ]
        self._matcher = PatternMatcher(patterns, budgets)

    def find(self, texts: Sequence[str]) -> Iterator[dict[int, int]]:
        """For each text, the numbers of the items in it, with their edits."""
        for found in self._matcher.find(texts):
            closest_last = sorted(found, key=found.get, reverse=True)
            closest = {
                self._owners[pattern]: found[pattern] for pattern in closest_last
            }
            yield {
                number: found.get(number, edits) for number, edits in closest.items()
            }


def _iter_passages(item: str, matching: MatchConfig) -> Iterator[str]:
    words = list(_WORD_PATTERN.finditer(item))
    ends = [word.end() for word in words]
    for first, word in enumerate(words):
        long_enough = bisect_left(ends, word.start() + matching.min_chars)
        if (last := max(first + matching.passage_words - 1, long_enough)) < len(words):
            yield item[word.start() : ends[last]]


def _is_trivial(item: str, matching: MatchConfig) -> bool:
    return (
        len(item) < matching.min_chars
        and len(_WORD_PATTERN.findall(item)) < matching.min_words
    )


def _normalize_text(text: str) -> str:
    return " ".join(text.casefold().split())
