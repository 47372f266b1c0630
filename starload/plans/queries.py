"""Named queries that run each batch job on a directory of tables and return its result.

The jobs run in a sandbox lake, so the input tables are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starload.functions.sales import row_count, sums
from starload.operators.frames import literal_frame, union_all
from starload.operators.parallel import parallel_map
from starload.operators.scratch import scratch_path
from starload.operators.star import lookup_natural_keys
from starload.plans import (
    attributes,
    dimensions,
    fact,
    gate,
    landing,
    publish,
    repair,
    silver,
    system_marks,
)
from starload.plans.load import run_load
from starload.schemas import (
    AMOUNTS,
    DIM_BRANCH,
    DIM_DATE,
    DIM_DEALER,
    DIMENSIONS,
    GRAIN_IDS,
    GRAIN_KEYS,
    INT,
    LONG,
    MEASURES_SCHEMA,
    DIM_MODEL,
    SALE_COLUMNS,
    TIMESTAMP,
    Dimension,
    schema,
)
from starload.sources.stored import (
    DIMENSION_TABLES,
    STAR_TABLES,
    read_dimensions,
    read_table,
    create_sandbox_lake,
)

PREVIEW_ROWS = 10
LATE_SINCE = "2024-07-01"
LATE_DAYS = 30

# As-of time of each replayed run; None means now. Restart scenarios add the stage to stop after.
EXTRACT_TIMES = ("2023-01-01", "2024-01-01", "2024-07-01", None)
LOAD_TIMES = ("2024-07-01", "2024-12-01", None)
RESTART_SCENARIOS = (
    ("2023-01-01", "bronze"),
    ("2024-01-01", "mark"),
    (None, "dimensions"),
)


def landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the landing lines that cannot be loaded, each with its rejection reason."""
    files = read_table(spark, tables_dir, "landing_files")
    parsed = landing.parse_lines(files, read_table(spark, tables_dir, "landing_lines"))
    return create_sandbox_lake(spark, tables_dir).rejected_lines.replace(
        landing.rejected_lines(parsed)
    )


def extract_per_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay scheduled extracts with a watermark per source system and return the run log."""
    source = read_table(spark, tables_dir, "source_cars")
    lake = create_sandbox_lake(spark, tables_dir)
    system_marks.register_systems(lake, source)
    for as_of in EXTRACT_TIMES:
        system_marks.extract_per_system(lake.reopened(), _filter_as_of(source, as_of))
    return (
        system_marks.get_run_log_table(lake.reopened()).read().filter(col("run_no") > 0)
    )


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully rebuild silver from bronze and return the written table."""
    lake = create_sandbox_lake(spark, tables_dir, "bronze_cars")
    silver.refresh_silver(lake, rebuild=True)
    return lake.silver.read()


def silver_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return ten silver rows without computing the full table."""
    return _build_silver(spark, tables_dir).limit(PREVIEW_ROWS)


def silver_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse bronze into silver and return its rows plus those quarantined for a missing id."""
    lake = create_sandbox_lake(spark, tables_dir, "bronze_cars")
    silver.refresh_silver(lake, cleanse=True)
    return union_all(
        [lake.silver.read(), silver.get_incomplete_sales_table(lake).read()]
    )


def silver_deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate sales into silver, keeping the earliest arrival, and return the written table."""
    source = read_table(spark, tables_dir, "source_cars")
    return silver.deduplicate_into_silver(
        create_sandbox_lake(spark, tables_dir), source
    )


def silver_gated_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run bronze through the quality gate twice and report each result and the rows accepted."""
    lake = create_sandbox_lake(spark, tables_dir, "bronze_cars")
    gate.append_passing_batches(lake)
    gate.append_passing_batches(lake.reopened())
    return gate.build_gate_report(lake.reopened())


def dim_model_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the model dimension from silver and return it with each row's merge outcome."""
    return _run_dimension_load(spark, tables_dir, DIM_MODEL)


def dim_branch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the branch dimension from silver and return it with each row's merge outcome."""
    return _run_dimension_load(spark, tables_dir, DIM_BRANCH)


def dim_dealer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the dealer dimension from silver and return it with each row's merge outcome."""
    return _run_dimension_load(spark, tables_dir, DIM_DEALER)


def dim_date_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert silver's new date ids and return the date dimension with each row's merge outcome."""
    return _run_dimension_load(spark, tables_dir, DIM_DATE)


def dimensions_first_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create all four dimensions from silver and return the union of their members."""
    lake = create_sandbox_lake(spark, tables_dir)
    sales = _build_silver(spark, tables_dir)

    def load_dimension(dimension: Dimension) -> DataFrame:
        dimensions.merge_members(
            lake, dimension, dimensions.extract_members(sales, dimension)
        )
        return dimensions.to_common_schema(lake.dimensions[dimension].read(), dimension)

    return union_all(parallel_map(spark, DIMENSIONS, load_dimension))


def dimension_change_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify silver's (id, attribute) pairs as new, changed or unchanged, without merging."""
    existing = read_dimensions(spark, tables_dir)
    return dimensions.preview_changes(_build_silver(spark, tables_dir), existing)


def surrogate_keys_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the consecutive surrogate keys that would be assigned to the source's new members."""
    source = read_table(spark, tables_dir, "source_cars")
    existing = read_dimensions(spark, tables_dir)

    def assign_keys(dimension: Dimension) -> DataFrame:
        members = source.select(dimension.id).dropna().distinct()
        max_key = dimensions.get_max_surrogate_key(dimension, existing[dimension])
        keyed = dimensions.assign_new_member_keys(
            members, existing[dimension], dimension, max_key
        )
        return dimensions.to_common_schema(keyed, dimension).drop("attribute")

    return union_all(parallel_map(spark, DIMENSIONS, assign_keys))


def dimension_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate dimension members and return the fact table with remapped rows flagged."""
    return repair.repair_star(create_sandbox_lake(spark, tables_dir, *STAR_TABLES))


def dealer_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each dealer's name history with effective date ranges."""
    source = read_table(spark, tables_dir, "source_cars")
    return attributes.write_dealer_history(
        create_sandbox_lake(spark, tables_dir), source
    )


def dim_date_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each date id to its most frequent calendar date."""
    return attributes.build_date_calendar(read_table(spark, tables_dir, "bronze_cars"))


def fact_first_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the fact table with one row per silver row and return the written table."""
    lake = create_sandbox_lake(spark, tables_dir, *DIMENSION_TABLES.values())
    return fact.create_fact(lake, _build_silver(spark, tables_dir))


def fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert silver aggregates into the fact table and return it with each row's merge outcome."""
    lake = create_sandbox_lake(spark, tables_dir, *STAR_TABLES)
    fact.merge_fact(lake, _build_silver(spark, tables_dir))
    return lake.fact.read_with_kinds("outcome")


def fact_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert silver aggregates into the fact table and return only the added and removed rows."""
    lake = create_sandbox_lake(spark, tables_dir, *STAR_TABLES)
    return fact.build_change_feed(
        fact.merge_fact(lake, _build_silver(spark, tables_dir))
    )


def fact_merge_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge unaggregated sales with SQL MERGE semantics and return fact rows with outcomes."""
    lake = create_sandbox_lake(spark, tables_dir, *STAR_TABLES)
    return fact.merge_fact_strictly(lake, _build_silver(spark, tables_dir))


def fact_restate_late_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restate dates with late arrivals and return the fact table with restated rows flagged."""
    lake = create_sandbox_lake(spark, tables_dir, *STAR_TABLES)
    source = read_table(spark, tables_dir, "source_cars")
    fact.restate_late_dates(lake, source, LATE_SINCE)
    return lake.fact.read_with_flag("restated")


def gold_catalog_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish copies of the star tables to the gold schema and query them by name and by path."""
    lake = create_sandbox_lake(spark, tables_dir)
    gold_fact = read_table(spark, tables_dir, "gold_fact")
    publish.publish_star(lake, gold_fact, read_dimensions(spark, tables_dir))
    return publish.describe_published(lake)


def star_flat_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the star schema as one denormalized table and return the written table."""
    gold_fact = read_table(spark, tables_dir, "gold_fact")
    export_dir = scratch_path(spark, "export")
    return publish.export_flat(
        gold_fact, read_dimensions(spark, tables_dir), export_dir
    ).read()


def lake_first_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the source into an empty lake and return denormalized fact rows with surrogate keys."""
    lake = create_sandbox_lake(spark, tables_dir)
    run_load(lake, read_table(spark, tables_dir, "source_cars"))
    denormalized = lookup_natural_keys(
        lake.fact.read(), lake.dimension_rows(), attributes=True
    )
    return denormalized.select(*publish.FLAT_SALES_SCHEMA.names, *GRAIN_KEYS)


def lake_incremental_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run an incremental load and return fact rows with their natural keys and merge outcomes."""
    return _run_incremental_load(spark, tables_dir, late_days=0)


def lake_run_with_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the same load as ``lake_incremental_run`` with a 30-day lookback for late arrivals."""
    return _run_incremental_load(spark, tables_dir, LATE_DAYS)


def lake_restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interrupt and restart three loads, then return bronze and fact totals per date."""
    source = read_table(spark, tables_dir, "source_cars")
    lake = create_sandbox_lake(spark, tables_dir)
    run_no_by_batch = {}
    for run_no, (as_of, last_stage) in enumerate(RESTART_SCENARIOS, start=1):
        run_load(lake, _filter_as_of(source, as_of), until=last_stage)
        lake = lake.reopened()
        run_load(lake, _filter_as_of(source, as_of))
        run_no_by_batch.setdefault(lake.bronze.notes.get("last_batch"), run_no)

    runs = literal_frame(
        spark, run_no_by_batch.items(), schema(batch_id=LONG, run_no=INT)
    )
    bronze_counts = (
        lake.bronze.read().groupBy("date_id", "batch_id").agg(row_count("bronze_rows"))
    )
    fact_totals = (
        lake.fact.read()
        .groupBy(DIM_DATE.key)
        .agg(row_count("fact_rows"), *sums(*AMOUNTS))
    )
    return (
        fact_totals.join(lake.dimensions[DIM_DATE].read(), DIM_DATE.key, "left")
        .join(bronze_counts.join(runs, "batch_id", "left"), "date_id", "left")
        .select("date_id", "run_no", "bronze_rows", "fact_rows", *AMOUNTS)
    )


def lake_tables_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay three loads and return all table metrics after each, queried by name and by path."""
    source = read_table(spark, tables_dir, "source_cars")
    lake = create_sandbox_lake(spark, tables_dir)
    metric_rows = []
    for run_no, as_of in enumerate(LOAD_TIMES, start=1):
        run_load(lake, _filter_as_of(source, as_of))
        metric_rows += [
            (run_no, *metrics) for metrics in publish.collect_table_metrics(lake)
        ]
    return literal_frame(
        spark, metric_rows, schema(schema(run_no=INT), publish.TABLE_METRICS_SCHEMA)
    )


def _build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.to_silver(read_table(spark, tables_dir, "bronze_cars"))


def _filter_as_of(source: DataFrame, as_of: str | None) -> DataFrame:
    """Return the source rows inserted before ``as_of``, or all rows if it is None."""
    return (
        source.filter(col("inserted_at") < lit(as_of).cast(TIMESTAMP))
        if as_of
        else source
    )


def _run_incremental_load(
    spark: SparkSession, tables_dir: str, late_days: int
) -> DataFrame:
    lake = create_sandbox_lake(
        spark, tables_dir, "water_mark", "bronze_cars", *STAR_TABLES
    )
    run_load(lake, read_table(spark, tables_dir, "source_cars"), late_days=late_days)
    fact_with_ids = lookup_natural_keys(
        lake.fact.read_with_kinds("outcome"), lake.dimension_rows()
    )
    return fact_with_ids.select(*GRAIN_IDS, *MEASURES_SCHEMA.names, "outcome")


def _run_dimension_load(
    spark: SparkSession, tables_dir: str, dimension: Dimension
) -> DataFrame:
    lake = create_sandbox_lake(spark, tables_dir, DIMENSION_TABLES[dimension])
    before_merge = lake.dimensions[dimension].read()
    members = dimensions.extract_members(_build_silver(spark, tables_dir), dimension)
    dimensions.merge_members(lake, dimension, members)
    return dimensions.describe_merge(
        before_merge, lake.dimensions[dimension].read(), dimension
    )
