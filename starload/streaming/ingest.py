"""Append-only streams. They track files rather than dates, so late-arriving rows are never lost."""

from pyspark.sql import DataFrame

from starload.operators.frames import find_new_rows
from starload.operators.matching import split_by_bloom_filter
from starload.operators.parallel import run_in_parallel
from starload.operators.scratch import materialize
from starload.plans.bronze import as_supplement, next_batch_id
from starload.plans.landing import get_valid_sales, parse_lines, rejected_lines
from starload.plans.silver import to_silver
from starload.schemas import (
    ARRIVAL_SCHEMA,
    LANDING_LINES_SCHEMA,
    SALE_SCHEMA,
    SALE_COLUMNS,
    SOURCE_SCHEMA,
)
from starload.sources.deliveries import Dialect
from starload.streaming.inbox import Inbox, MicroBatch, drain
from starload.tables.lake import Lake


def ingest_lines(
    lake: Lake, inbox: Inbox, files: DataFrame, dialect: Dialect = Dialect()
) -> None:
    """Parse lines into the source table using the headers in ``files``; quarantine invalid ones."""

    def process_batch(batch: MicroBatch) -> None:
        parsed_df = materialize(parse_lines(files, batch.rows, dialect))
        run_in_parallel(
            lake.spark,
            lambda: batch.append_once(lake.source, get_valid_sales(parsed_df)),
            lambda: batch.append_once(lake.rejected_lines, rejected_lines(parsed_df)),
        )

    drain(lake, "lines", inbox.read(lake, LANDING_LINES_SCHEMA), process_batch)


def ingest_sales(lake: Lake, inbox: Inbox) -> None:
    """Append every incoming row, with its source system and arrival time, to bronze and silver."""

    def process_batch(batch: MicroBatch) -> None:
        batch_id = next_batch_id(lake)
        bronze_df = as_supplement(batch.rows, batch_id, *ARRIVAL_SCHEMA.names)
        silver_df = to_silver(batch.rows, *ARRIVAL_SCHEMA.names)
        run_in_parallel(
            lake.spark,
            lambda: batch.append_once(
                lake.bronze, bronze_df, last_batch=batch_id, fed_by="a stream"
            ),
            lambda: batch.append_once(lake.silver, silver_df, recipe="streamed"),
        )

    drain(lake, "sales", inbox.read(lake, SOURCE_SCHEMA), process_batch)


def ingest_distinct_sales(lake: Lake, inbox: Inbox) -> None:
    """Deduplicate incoming sales and append those not already in silver.

    Duplicates can arrive years apart, so state cannot expire and a state store would grow into a
    second copy of silver. Instead, silver itself is pruned to the micro-batch's dates and checked
    against a Bloom filter of its rows, so only likely duplicates are shuffled and compared.
    """

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(lake.silver):
            return
        candidates_df = batch.rows.limit(0)
        if lake.silver.exists:
            pruned_df = lake.silver.read(where=lake.silver.near(batch.rows, "date_id"))
            candidates_df, _ = split_by_bloom_filter(
                pruned_df.select(*SALE_COLUMNS), batch.rows
            )
        new_sales_df = find_new_rows(batch.rows, candidates_df)
        lake.silver.append(to_silver(new_sales_df), recipe="streamed", **batch.notes)

    drain(lake, "distinct_sales", inbox.read(lake, SALE_SCHEMA), process_batch)
