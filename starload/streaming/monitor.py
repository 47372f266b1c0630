"""Streaming aggregation of daily arrival metrics."""

from starload.quality.arrivals import count_arrivals
from starload.schemas import DATE_TYPE, LONG, SOURCE_SCHEMA, STRING, schema
from starload.streaming.inbox import Inbox, MicroBatch, drain
from starload.tables.lake import Lake
from starload.tables.merge import upsert
from starload.tables.table import Table

DAILY_ARRIVALS_KEY_SCHEMA = schema(arrival_date=DATE_TYPE, source_system=STRING)
DAILY_ARRIVALS_SCHEMA = schema(
    DAILY_ARRIVALS_KEY_SCHEMA,
    row_count=LONG,
    null_id_rows=LONG,
    bad_date_rows=LONG,
    max_date_id=STRING,
)


def get_daily_arrivals_table(lake: Lake) -> Table:
    """Return the metrics table, which has one row per arrival date and source system."""
    return lake.table("state/daily_arrivals", DAILY_ARRIVALS_SCHEMA)


def monitor_arrivals(lake: Lake, inbox: Inbox) -> None:
    """Update the daily arrival metrics.

    There is no watermark, so late rows always count. State is one row per date and source system.
    """
    table = get_daily_arrivals_table(lake)

    def process_batch(batch: MicroBatch) -> None:
        # The stream emits updated totals rather than deltas, so replaying a batch is idempotent.
        upsert(table, batch.rows, DAILY_ARRIVALS_KEY_SCHEMA.names)

    drain(
        lake,
        "arrivals",
        count_arrivals(inbox.read(lake, SOURCE_SCHEMA)),
        process_batch,
        mode="update",
    )
