"""Streaming updates to the star schema. Sales may arrive out of order."""

from functools import partial

from starload.operators.matching import matching
from starload.operators.parallel import parallel_map
from starload.operators.scratch import materialize
from starload.plans.dimensions import extract_members, merge_members
from starload.plans.fact import build_fact_rows, aggregate_by_grain
from starload.plans.silver import to_silver
from starload.schemas import (
    AMOUNTS,
    ATTRIBUTES,
    DIM_DATE,
    DIM_DEALER,
    DIMENSIONS,
    GRAIN_IDS,
    GRAIN_KEYS,
    SALE_SCHEMA,
    SOURCE_SCHEMA,
    Dimension,
)
from starload.streaming.inbox import Inbox, MicroBatch, drain
from starload.tables.lake import Lake
from starload.tables.merge import replace_matching


def upsert_dealers(lake: Lake, inbox: Inbox) -> None:
    """Upsert incoming dealers into their dimension, keeping the name with the latest inserted_at.

    If an incoming dealer has no name, the existing name is preserved.
    """
    dealers_df = inbox.read(lake, SOURCE_SCHEMA).select(
        DIM_DEALER.id, DIM_DEALER.attribute, "inserted_at"
    )
    drain(
        lake,
        "dealers",
        dealers_df,
        partial(_merge_dimension, lake, DIM_DEALER, newest_by="inserted_at"),
    )


def upsert_star(lake: Lake, inbox: Inbox) -> None:
    """Merge each micro-batch into the dimensions, then add its amounts to the fact table totals."""

    def process_batch(batch: MicroBatch) -> None:
        parallel_map(
            lake.spark,
            DIMENSIONS,
            lambda dimension: _merge_dimension(lake, dimension, batch),
        )
        if batch.is_new_to(lake.fact):
            _add_to_fact(lake, batch)

    sales_df = to_silver(inbox.read(lake, SALE_SCHEMA)).select(
        *GRAIN_IDS, *ATTRIBUTES, *AMOUNTS
    )
    drain(lake, "star", sales_df, process_batch)


def _merge_dimension(
    lake: Lake, dimension: Dimension, portion: MicroBatch, newest_by: str = "date_id"
) -> None:
    if portion.is_new_to(lake.dimensions[dimension]):
        members_df = extract_members(portion.rows, dimension, newest_by)
        merge_members(lake, dimension, members_df, is_portion=True, **portion.notes)


def _add_to_fact(lake: Lake, portion: MicroBatch) -> None:
    """Add a micro-batch's totals to the fact table by grain. Unmatched fact rows aren't shuffled."""
    table = lake.fact
    updates_df = materialize(
        aggregate_by_grain(build_fact_rows(portion.rows, lake.dimension_rows()))
    )
    keys_df = updates_df.select(*GRAIN_KEYS)
    parts = table.parts_sharing(updates_df, DIM_DATE.key)
    if parts:
        existing_df = materialize(matching(table.read(parts), keys_df))
        updates_df = aggregate_by_grain(updates_df.unionByName(existing_df))
        # New keys have no rows to delete, so avoid sending them to the executors again.
        keys_df = existing_df.select(*GRAIN_KEYS).distinct()
    replace_matching(table, parts, keys_df, table.stage(updates_df), **portion.notes)
