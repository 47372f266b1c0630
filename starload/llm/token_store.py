"""Binary storage for a tokenized corpus, giving training jobs random access to any token.

The store is a directory. Each ``.dac`` file holds a sequence of segments (see ``dac``), and the
Parquet table ``segments`` records each segment's location and its start position in the corpus.
Every task attempt writes its own file. The table is committed last and lists only files from
successful attempts, so a lost executor leaves at most an orphan file.
"""

from contextlib import ExitStack
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, sequence

from starload import files
from starload.llm.dac import Segment, encode_segment
from starload.llm.documents import deduplicate_by_id
from starload.llm.ragged import BLOCK_BYTES, Batches, Ragged, row_blocks, run_bounds
from starload.llm.vocabulary import Vocabulary
from starload.operators.lookup import lookup_join
from starload.operators.ordering import with_running_total
from starload.operators.scratch import materialize
from starload.operators.sizes import get_shuffle_partitions

SEGMENT_SCHEMA = (
    "file string, offset long, length long, first_doc_id long, n_tokens long"
)
# Positions are matched to segments by an equi-join on chunks of this many tokens.
TOKENS_PER_CHUNK = 2**20


def write_tokens(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    segment_bytes: int = BLOCK_BYTES,
) -> None:
    """Write all token ids of each document, followed by ``end_id``, in ascending doc_id order.

    Each segment covers about ``segment_bytes`` of document text. Null text is treated as empty.
    Null and duplicate ids are handled by ``deduplicate_by_id``. ``path`` must be on a file system
    that Arrow can access from all executors, and must not already contain a store.
    """
    path = files.qualify_path(docs.sparkSession, path)
    if files.exists(docs.sparkSession, f"{path}/segments"):
        raise FileExistsError(path)
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_partition = partial(_write_file, path, vocabulary, end_id, segment_bytes)
    segments = materialize(sorted_docs.mapInArrow(write_partition, SEGMENT_SCHEMA))

    segments_with_end = with_running_total(
        segments, ["first_doc_id"], col("n_tokens"), "end"
    )
    start = (col("end") - col("n_tokens")).alias("start")
    segments_with_end.select(*segments.columns, start).write.parquet(f"{path}/segments")


def read_tokens(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each stored document's doc_id, ``start`` position, n_tokens and token ``ids``.

    The ids are an array, or if ``packed``, a binary of little-endian unsigned 32-bit integers.
    """
    path = files.qualify_path(spark, path)

    def decode_segments(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            segment = open_segment(path, entry)
            doc_tokens = segment.documents()
            ids = Ragged(doc_tokens.values.view("<i4"), doc_tokens.bounds)
            yield pa.record_batch(
                {
                    "doc_id": segment.doc_ids,
                    "start": entry["start"] + ids.bounds[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary() if packed else ids.to_lists(),
                }
            )

    segments = _read_segments(spark, path).repartition(get_shuffle_partitions(spark))
    ids_type = "binary" if packed else "array<int>"
    return segments.mapInArrow(
        decode_segments, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the token_id and doc_id at each row's ``position`` in the corpus.

    Only the requested tokens are decoded. Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    path = files.qualify_path(spark, path)

    def lookup_tokens(batches: Batches) -> Batches:
        for batch in batches:
            bounds = run_bounds(batch["start"].to_numpy())
            positions_by_segment = Ragged(batch["position"].to_numpy(), bounds)
            for entry, corpus_positions in zip(
                batch.take(bounds[:-1]).to_pylist(), positions_by_segment
            ):
                segment = open_segment(path, entry)
                offsets = corpus_positions - entry["start"]
                yield pa.record_batch(
                    {
                        "position": corpus_positions,
                        "token_id": segment.tokens_at(offsets).astype(np.int32),
                        "doc_id": segment.doc_ids[
                            segment.bounds.searchsorted(offsets, "right") - 1
                        ],
                    }
                )

    first = col("start")
    last = col("start") + col("n_tokens") - 1
    chunk_ids = sequence(
        floor(first / TOKENS_PER_CHUNK), floor(last / TOKENS_PER_CHUNK)
    )
    segments = materialize(
        _read_segments(spark, path).withColumn("stretch", explode(chunk_ids))
    )
    position = col("position").cast("long")
    requested = positions.select(
        position, floor(position / TOKENS_PER_CHUNK).alias("stretch")
    )
    return (
        lookup_join(requested, segments, ["stretch"], "inner")
        .filter(position.between(first, last))
        .sortWithinPartitions("position")
        .mapInArrow(lookup_tokens, "position long, token_id int, doc_id long")
    )


def open_segment(path: str, entry: dict) -> Segment:
    """Open the segment described by a row of the ``segments`` table. No Spark session is required.

    Local files are memory-mapped. For remote stores, the segment's byte range is fetched.
    """
    fs, file_path = _get_fs_and_path(f"{path}/{entry['file']}")
    is_local = isinstance(fs, LocalFileSystem)
    with (
        pa.memory_map(file_path) if is_local else fs.open_input_file(file_path)
    ) as stream:
        stream.seek(entry["offset"])
        return Segment(stream.read_buffer(entry["length"]))


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SEGMENT_SCHEMA}, start long").parquet(
        f"{path}/segments"
    )


def _write_file(
    path: str, vocabulary: Vocabulary, end_id: int, segment_bytes: int, batches: Batches
) -> Batches:
    fs, store_dir = _get_fs_and_path(path)
    file_name, stream = f"{uuid4().hex}.dac", None
    with ExitStack() as stack:
        for rows, texts in row_blocks(batches, segment_bytes):
            ids, doc_ids = vocabulary.encoder().encode(texts), rows["doc_id"].to_numpy()
            ids = Ragged.of_lengths(
                np.insert(ids.values, ids.bounds[1:], end_id), ids.lengths + 1
            )
            if stream is None:
                fs.create_dir(store_dir)
                stream = stack.enter_context(
                    fs.open_output_stream(f"{store_dir}/{file_name}")
                )
            entry = {
                "file": file_name,
                "offset": stream.tell(),
                "length": stream.write(encode_segment(doc_ids, ids)),
                "first_doc_id": int(doc_ids[0]),
                "n_tokens": len(ids.values),
            }
            yield pa.RecordBatch.from_pylist([entry])


def _get_fs_and_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path (unescaped, s3a instead of s3) to an Arrow file system and path."""
    if path.startswith("/"):
        return LocalFileSystem(), path
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))
