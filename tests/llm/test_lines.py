"""Test line deduplication against a pure-Python reference implementation."""

import random

from starload.llm.lines import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    Texts,
    ascii_lower,
    documents,
    assign_random_ids,
)
from tests.support import get_physical_plan, values


def reference_line_dedup(texts: Texts) -> list[tuple]:
    first_doc_by_line, results = {}, []
    for doc_id, text in sorted(texts.items()):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            key = ascii_lower(line.strip(" \t\n\v\f\r"))
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def test_keeps_line_only_in_first_document_despite_skew(spark, many_partitions):
    rng = random.Random(0)
    hot_line_variants = [
        "Accept all cookies",
        "\taccept ALL cookies \r",
        "accept  all cookies",
    ]
    edge_cases = [
        "",
        "nine char",
        "ten chars!",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "éééééééééé",
        "😀" * 9,
        " nine char ",
    ]
    line_pool = (
        hot_line_variants * 100
        + edge_cases * 5
        + [f"line number {n}" for n in range(400)]
    )
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(12))) for _ in range(600)]
    texts = assign_random_ids(
        [*texts, *EDGE_CASE_TEXTS * 2, "\n".join(rng.choices(line_pool, k=30_000))]
    )
    docs_df = documents(spark, texts)

    deduped_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df))
    actual = values(
        deduped_df, "document.doc_id", "document.text", "n_lines", "n_dropped"
    )
    assert actual == reference_line_dedup(texts)
    assert deduped_df.select("document.*").columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]


def test_bitmaps_are_run_length_encoded_and_use_range_shuffle(spark):
    shared_line = "a line that both have"
    second_doc = (2, "\n".join(["a", "b", shared_line, shared_line, "c"]))
    bitmaps_df = build_keep_bitmaps(
        documents(
            spark, [(1, shared_line), second_doc, second_doc, (None, shared_line)]
        )
    )
    assert values(bitmaps_df) == [(1, 1, 0, [(0, 1)]), (2, 5, 2, [(0, 2), (4, 1)])]

    plan = get_physical_plan(bitmaps_df.select("*"))
    assert "rangepartitioning(high" in plan and "hashpartitioning(high" not in plan
    assert "text" not in plan and "Python" not in plan
