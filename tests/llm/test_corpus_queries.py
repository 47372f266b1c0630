"""Test the named corpus queries and the pipeline on sample and empty tables."""

import random
import struct
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starload.llm import queries
from starload.operators.scratch import materialize
from starload.registry import discover_queries
from starload.specification import get_reference_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, make_df, values

QUERIES = discover_queries(queries)


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    docs = read_sample_table(small_dir, "documents").sort_values("doc_id")
    return dict(zip(docs.doc_id, docs.text))


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if get_reference_sql(QUERIES[name])]
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, medium_dir), get_reference_sql(QUERIES[name]), medium_dir
    )


def test_token_lengths_and_stored_ids_match_reference_tokenizer(
    spark, small_dir, texts, library
):
    sequences = [library.encode(text).ids for text in texts.values()]
    assert values(queries.token_lengths(spark, small_dir)) == [
        (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 1024)
        for (doc_id, text), token_ids in zip(texts.items(), sequences)
    ]
    offsets = accumulate((len(token_ids) + 1 for token_ids in sequences), initial=0)
    assert values(queries.stored_token_ids(spark, small_dir)) == [
        (doc_id, offset, len(token_ids) + 1, crc32(pack_token_ids([*token_ids, 2])))
        for doc_id, offset, token_ids in zip(texts, offsets, sequences)
    ]


def test_bpe_round_trip_returns_token_and_text_digests(
    spark, small_dir, texts, by_ranks
):
    def compute_expected(text: str) -> tuple:
        token_ids = by_ranks.encode_ordinary(text)
        digests = (
            sha256(content).hexdigest()
            for content in (pack_token_ids(token_ids), text.encode())
        )
        return (len(token_ids), *digests, len(text))

    actual = values(queries.bpe_round_trip(spark, small_dir))
    assert actual == [
        (doc_id, *compute_expected(text)) for doc_id, text in texts.items()
    ]


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, small_dir, texts
):
    items = read_sample_table(small_dir, "benchmark").text
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert (
        values(queries.benchmark_leaks(spark, small_dir), "doc_id", "contaminated")
        == expected
    )


def test_empty_tables_give_empty_results(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(Path(small_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    all_queries = [corpus_pipeline.run, *QUERIES.values()]
    with ThreadPoolExecutor() as pool:
        results = list(
            pool.map(lambda query: values(query(spark, str(tmp_path))), all_queries)
        )
    assert results == [[]] * len(all_queries)


def test_pipeline_resumes_after_last_completed_stage(
    spark, small_dir, medium_dir, texts, tmp_path, monkeypatch
):
    def run_with_filters(tables_dir: str, first_filter: str, second_filter: str):
        stages = [
            ("first", lambda spark, docs, input_dir: docs.filter(first_filter)),
            ("second", lambda spark, docs, input_dir: docs.filter(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_in(spark, tables_dir, str(tmp_path))

    failing_filter = "isnull(assert_true(doc_id < 0, 'stopped midway'))"
    with pytest.raises(Exception, match="stopped midway"):
        run_with_filters(small_dir, "doc_id >= 10", failing_filter)
    resumed_df = run_with_filters(small_dir, failing_filter, "doc_id < 50")
    assert (
        values(resumed_df, "doc_id")
        == [doc_id for doc_id in texts if 10 <= doc_id < 50]
        != []
    )
    with pytest.raises(FileExistsError):
        run_with_filters(medium_dir, "true", "true")


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path, by_ranks):
    rng = random.Random(0)

    def generate_line(num_words: int = 100) -> str:
        return " ".join(generate_words(rng, num_words, 200))

    # The toxic phrase, footer and benchmark item are synthetic.
    toxic_phrase = "you blorp, you snarf"
    footer = "All rights reserved by nobody"
    item = generate_line(20)
    texts = {
        n: f"{generate_line()} {toxic_phrase}" if n < 21 else generate_line()
        for n in range(60)
    }
    texts |= {n: f"{generate_line()}\n{footer}" for n in (60, 61)}
    texts |= {
        62: texts[30],
        63: f"{texts[31]} and more",
        64: f"{generate_line()} {item[:-4]} {generate_line()}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=70))
    labels = [{"doc_id": n, "quality": 1, "toxic": int(n < 21)} for n in range(1, 60)]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    rows = [
        (doc_id, text, len(text or ""))
        for doc_id, text in [*texts.items(), (40, texts[40])]
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, n_chars long")
    )

    input_dtypes, remaining_ids, removed_by_stage = docs.dtypes, set(texts), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
        removed_by_stage.append(remaining_ids - set(values(docs, "doc_id")))
        remaining_ids -= removed_by_stage[-1]
    assert removed_by_stage == [set(range(21)), {62}, {63}, {64}]

    texts[61] = texts[61].partition("\n")[0]
    assert values(docs, "doc_id", "n_chars") == [
        (n, len(texts[n] or "")) for n in sorted(remaining_ids)
    ]
    token_ids_by_doc = {
        n: by_ranks.encode_ordinary(texts[n] or "") for n in sorted(remaining_ids)
    }
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert values(encoded_df) == [
        (n, len(token_ids), token_ids, True)
        for n, token_ids in token_ids_by_doc.items()
    ]


def test_leak_truncated_by_line_dedup_is_dropped_before_tokenization(spark, tmp_path):
    rng = random.Random(0)

    def generate_line(num_words: int = 100) -> str:
        return " ".join(generate_words(rng, num_words, 200))

    # The toxic phrase and benchmark item are synthetic.
    toxic_phrase = "you blorp, you snarf"
    item = f"{generate_line(13)}\n{generate_line(25)}\n{generate_line(6)}"
    texts = [
        f"{generate_line()} {toxic_phrase}" if n < 20 else generate_line()
        for n in range(60)
    ]
    texts += [f"{generate_line()} {item} {generate_line()}" for _ in range(2)]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "labels": {"doc_id": range(60), "toxic": [int(n < 20) for n in range(60)]},
        "benchmark": {"item_id": [1], "text": [item]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    encoded_df = corpus_pipeline.run_in(spark, str(tmp_path), str(tmp_path / "stages"))
    deduplicated_df = spark.read.parquet(
        str(tmp_path / "stages" / "jaccard_join")
    ).filter("doc_id >= 60")
    assert [item in text for _, text in values(deduplicated_df, "doc_id", "text")] == [
        True,
        False,
    ]
    assert values(encoded_df, "doc_id") == list(range(20, 60))
