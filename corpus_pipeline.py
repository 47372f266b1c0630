"""Convert raw documents to token ids: filter toxicity, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output and the tables directory. All stages but
the last preserve their input columns. Null text is treated as empty. From line deduplication
onward there is one row per doc_id, chosen by ``starload.llm.documents.deduplicate_by_id``.

    spark-submit corpus_pipeline.py /data/crawl /data/token-ids --work-dir /data/stages
"""

from argparse import ArgumentParser
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from starload import files
from starload.llm import bpe
from starload.llm.contamination import drop_leaks
from starload.llm.jaccard import drop_near_duplicates
from starload.llm.lines import apply_bitmaps, build_keep_bitmaps
from starload.llm.tables import read_corpus_table, read_toxicity_labels
from starload.llm.toxicity import fit_severity
from starload.llm.vocabulary import BYTE_BPE_RANKS, Vocabulary
from starload.operators.scratch import freeing_shuffles, scratch_path
from starload.session import start_session


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop the documents it flags."""
    model = fit_severity(docs, read_toxicity_labels(spark, sf_dir))
    return docs.filter(~model.rate("text")["toxic"])


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each in its first document. Drop documents this leaves blank."""
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs))
    document = col("document")
    has_changed = col("n_dropped") > 0
    filtered_df = deduped_df.filter(~has_changed | document["text"].rlike(r"\S"))
    if "n_chars" in docs.columns:
        n_chars = when(has_changed, length(document["text"])).otherwise(
            document["n_chars"]
        )
        document = document.withField("n_chars", n_chars)
    return filtered_df.select(document.alias("document")).select("document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into doc_id, n_tokens, ids and whether the ids decode back to the text."""
    tokens = bpe.encode("text", Vocabulary(spark, BYTE_BPE_RANKS), ("ids", "bytes"))
    original_bytes = coalesce("text", lit("")).cast("binary")
    return docs.select("doc_id", "text", tokens.alias("tokens")).select(
        "doc_id",
        size("tokens.ids").cast("long").alias("n_tokens"),
        "tokens.ids",
        (col("tokens.bytes") == original_bytes).alias("round_trips"),
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("byte_level_bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    return run_in(spark, sf_dir, scratch_path(spark, "stages"))


def run_in(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``work_dir`` under the stage name.

    An interrupted run resumes after its last completed stage. Use a new directory if the input
    tables change.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    _claim_work_dir(spark, work_dir, files.qualify_path(spark, sf_dir))
    with freeing_shuffles(spark):
        for name, stage in STAGES:
            output_path, temp_path = (
                f"{work_dir}/{name}",
                f"{work_dir}/_{name}-{uuid4().hex}",
            )
            if not files.exists(spark, output_path):
                stage(spark, docs, sf_dir).write.parquet(temp_path)
                files.move(spark, temp_path, output_path)
            docs = spark.read.parquet(output_path)
    return docs


def _claim_work_dir(spark: SparkSession, work_dir: str, tables_dir: str) -> None:
    """Record the input path in ``work_dir`` so runs on other inputs can't reuse its checkpoints."""
    marker_path = f"{work_dir}/tables.txt"
    if not files.list_names(spark, work_dir):
        files.create_text(spark, marker_path, tables_dir)
    if (
        not files.exists(spark, marker_path)
        or files.read_text(spark, marker_path) != tables_dir
    ):
        raise FileExistsError(
            f"{work_dir} holds something other than the stages of {tables_dir}"
        )


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="the folder of documents, labels and benchmark as parquet"
    )
    parser.add_argument("output", help="a new folder to write the token ids to")
    parser.add_argument(
        "--work-dir", help="a folder that keeps each stage's result for a restart"
    )
    options = parser.parse_args()
    run_in(start_session(), options.tables, options.work_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
