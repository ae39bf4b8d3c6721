"""Jobs that load all or part of the warehouse and return the published result.

Each job reads the source tables in ``source_dir`` and writes to the warehouse at ``location``, or to a
temporary warehouse if no location is given. The staging and calendar jobs and ``fact_reset`` also work on
an existing warehouse; the others create a new one. For the daily refresh of an existing warehouse, use
``starloom.plans.load.full_load``.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.times import DateRange, time_literal
from starloom.operators.frames import aggregate, union_all
from starloom.operators.scd2 import format_validity_bounds
from starloom.plans import point_in_time, summaries
from starloom.plans.calendar import days, extract_event_dates, extend_calendar
from starloom.plans.change_feed import build_change_feed
from starloom.plans.declarations import (
    publish_declarations,
    get_published_counts,
    run_and_count_staff_conflicts,
)
from starloom.plans.dimensions import (
    INVENTORY_DIMENSION,
    STAFF_DIMENSION,
    UNIQUE_STAFF_DIMENSION,
    Dimension,
    build_store_locations,
)
from starloom.plans.facts import rebuild_fact, reset_facts, with_dimension_columns
from starloom.plans.load import (
    LoadOptions,
    backfill_dimensions,
    begin_load,
    full_load,
    merge_staged,
    refresh_core,
    refresh_dimensions,
    set_up,
    bootstrap_from_snapshots,
)
from starloom.plans.staging import (
    seed_watermark_log,
    log_load,
    stage,
    stage_with_lookback,
    read_staged_sources,
)
from starloom.schema import core, staging
from starloom.schema.spec import Table
from starloom.session import run_concurrently
from starloom.settings import LOAD_TIME
from starloom.sources.snapshots import (
    SourceHistory,
    get_snapshot_at,
    get_sources_by_run,
)
from starloom.sources.tables import Sources
from starloom.storage.warehouse import Draft, Release, Warehouse

LOOKBACK = timedelta(days=7)

_INVENTORY_VERSION_COLUMNS = ["inventory_id", "version_no AS inventory_version"]
_STAFF_VERSION_COLUMNS = ["staff_id", "version_no AS staff_version"]


def _stage_tables(
    spark: SparkSession,
    source_dir: str,
    location: str | None,
    tables: Sequence[Table],
    run_ts: datetime = LOAD_TIME,
) -> Draft:
    warehouse = Warehouse(spark, location)
    sources = Sources.in_folder(spark, source_dir)
    if any(table in staging.CHANGE_EXTRACTS for table in tables):
        seed_watermark_log(warehouse, sources["load_log"])
    with warehouse.draft() as draft:
        stage(draft, sources, run_ts, tables)
    return draft


def stage_film(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Copy the film table into staging, where the inventory merge looks up film attributes.

    Returns the staged films. Feature lists and search vectors are passed through unparsed.
    """
    return _stage_tables(spark, source_dir, location, [staging.FILM]).read(staging.FILM)


def stage_rental(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Copy all rentals into staging, so both fact tables are built from a consistent snapshot.

    Returns the staged rows without cleaning, including duplicates and unknown IDs.
    """
    return _stage_tables(spark, source_dir, location, [staging.RENTAL]).read(
        staging.RENTAL
    )


def stage_payment(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Copy all payments into staging, so both fact tables are built from a consistent snapshot.

    Returns the staged rows without cleaning, including duplicates and corrections.
    """
    return _stage_tables(spark, source_dir, location, [staging.PAYMENT]).read(
        staging.PAYMENT
    )


def stage_store_locations(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stage the store, address and city tables, and join them to resolve each store's location.

    Returns one row per store. Staff at a store that is not ``located`` get no dimension version.
    """
    draft = _stage_tables(
        spark, source_dir, location, [staging.STORE, staging.ADDRESS, staging.CITY]
    )
    return build_store_locations(read_staged_sources(draft))


def stage_inventory_delta(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    run_ts: datetime = LOAD_TIME,
) -> DataFrame:
    """Stage only the inventory rows that changed since the last load, to keep the merge small.

    Returns the staged rows. The inventory watermark advances to ``run_ts`` in the same release.
    """
    return _stage_tables(spark, source_dir, location, [staging.INVENTORY], run_ts).read(
        staging.INVENTORY
    )


def stage_staff_delta(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    run_ts: datetime = LOAD_TIME,
) -> DataFrame:
    """Stage only the staff rows that changed since the last load, to keep the merge small.

    Returns the staged rows. The staff watermark advances to ``run_ts`` in the same release.
    """
    return _stage_tables(spark, source_dir, location, [staging.STAFF], run_ts).read(
        staging.STAFF
    )


def stage_inventory_lookback(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    run_ts: datetime = LOAD_TIME,
) -> DataFrame:
    """Stage inventory changes with a one-week lookback from the watermark to capture late-arriving rows.

    Rows unchanged since the last snapshot are excluded, so the overlap creates no duplicate versions.
    Returns the staged rows, with ``is_late`` set on those found only by the lookback.
    """
    warehouse = Warehouse(spark, location)
    sources = Sources.in_folder(spark, source_dir)
    _, history = run_concurrently(
        spark,
        lambda: seed_watermark_log(warehouse, sources["load_log"]),
        lambda: SourceHistory(sources, "inventory"),
    )
    last_snapshot = get_snapshot_at(history.snapshots, history.watermarks[-1])
    with warehouse.draft() as draft:
        return stage_with_lookback(
            draft, staging.INVENTORY, history.current, last_snapshot, run_ts, LOOKBACK
        )


def update_staging(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    run_ts: datetime = LOAD_TIME,
) -> DataFrame:
    """Run the staging phase of a load: stage all eight sources and advance both watermarks in one release.

    Returns one row per staging table with its row count and distinct ID count, plus the previous and
    new watermarks for the two incremental extracts.
    """
    draft = _stage_tables(spark, source_dir, location, staging.SOURCE_TABLES, run_ts)
    return summaries.summarize_staging(draft.base, draft)


def watermark_advance(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    run_ts: datetime = LOAD_TIME,
) -> DataFrame:
    """Record a run for inventory, staff and film in the watermark log without staging any data.

    Returns one row per logged table name with its old and new watermarks, which also exposes misspelled names.
    """
    warehouse = Warehouse(spark, location)
    seed_watermark_log(warehouse, Sources.in_folder(spark, source_dir)["load_log"])
    with warehouse.draft() as draft:
        log_load(
            draft,
            [staging.INVENTORY.name, staging.STAFF.name, staging.FILM.name],
            run_ts,
        )
    return summaries.diff_watermarks(draft.base, warehouse.release())


def dim_date(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Populate the date dimension from ``start_date`` through ``end_date``, preserving existing dates.

    An omitted bound defaults to the earliest or latest rental, return or payment date. Returns the
    full date dimension, one row per day.
    """
    warehouse = Warehouse(spark, location)
    sources = Sources.in_folder(spark, source_dir)
    if not (start_date and end_date):
        event_dates = extract_event_dates(sources["rental"], sources["payment"])
        min_date, max_date = event_dates.selectExpr(
            "min(date_actual)", "max(date_actual)"
        ).first()
        start_date = start_date or min_date
        end_date = end_date or max_date
    if start_date and end_date:
        with warehouse.draft() as draft:
            extend_calendar(draft, days(spark, DateRange(start_date, end_date)))
    return warehouse.read(core.DIM_DATE)


def dim_date_extend(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Add missing event dates to the date dimension, since the fact tables drop events it does not cover.

    Returns one row per added date with its event count.
    """
    warehouse = Warehouse(spark, location)
    sources = Sources.in_folder(spark, source_dir)
    with warehouse.draft() as draft:
        set_up(draft)
    event_dates = extract_event_dates(sources["rental"], sources["payment"])
    with warehouse.draft() as draft:
        extend_calendar(draft, event_dates)
    new_dates = warehouse.read(core.DIM_DATE).join(
        draft.base.read(core.DIM_DATE), "date_dim_pk", "left_anti"
    )
    return new_dates.join(
        aggregate(event_dates, ["date_actual"], "count(*) AS events"),
        "date_actual",
        "left",
    ).selectExpr(
        "date_dim_pk",
        "date_actual",
        "week_of_year_iso",
        "weekend_indr",
        "coalesce(events, 0) AS event_count",
    )


def _merge_runs_sequentially(
    spark: SparkSession, source_dir: str, location: str | None, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.new(spark, location)
    sources = Sources.in_folder(spark, source_dir)
    for changes in SourceHistory(sources, dimension.name).changes_run_by_run():
        with warehouse.draft() as draft:
            dimension.merge(draft, changes, sources)
    return format_validity_bounds(warehouse.read(dimension.table))


def dim_inventory(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 inventory dimension by merging each snapshot's changes in order, then the current ones.

    Returns one row per version with its film attributes. See ``starloom.operators.scd2`` for the merge rules.
    """
    return _merge_runs_sequentially(
        spark, source_dir, location, INVENTORY_DIMENSION
    ).drop("is_inferred")


def dim_staff(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 staff dimension by merging each snapshot's changes in order, then the current ones.

    Returns one row per version with its store location. See ``starloom.operators.scd2`` for the merge rules.
    """
    return _merge_runs_sequentially(spark, source_dir, location, STAFF_DIMENSION)


def dimension_change_feed(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    run_ts: datetime = LOAD_TIME,
) -> DataFrame:
    """Return the dimension versions that the current load inserts, opens and closes.

    Each row includes all attributes and exact validity bounds, so a downstream mart can update its copy of the
    dimensions incrementally, as ``starloom.plans.change_feed.apply_change_feed`` does, instead of reloading them.
    """
    warehouse = Warehouse.new(spark, location)
    sources = Sources.in_folder(spark, source_dir)
    bootstrap_from_snapshots(warehouse, sources)
    with warehouse.draft() as draft:
        refresh_dimensions(draft, sources, run_ts)
    return format_validity_bounds(build_change_feed(draft.base, draft), exact=True)


def _load_with_history(
    spark: SparkSession,
    source_dir: str,
    location: str | None,
    build_fact: Callable[[Draft, Sources], None],
) -> Release:
    warehouse = Warehouse.new(spark, location)
    sources = Sources.in_folder(spark, source_dir)
    with warehouse.draft() as draft:
        backfill_dimensions(draft, sources)
        build_fact(draft, sources)
    return warehouse.release()


def _build_fact_with_versions(
    spark: SparkSession, source_dir: str, location: str | None, fact: Table
) -> DataFrame:
    release = _load_with_history(
        spark,
        source_dir,
        location,
        lambda draft, sources: rebuild_fact(draft, fact, sources),
    )
    return with_dimension_columns(
        release, fact, _INVENTORY_VERSION_COLUMNS, _STAFF_VERSION_COLUMNS
    )


def fact_payment(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Build the payment fact table against the full inventory and staff history.

    Returns one row per payment ID, date and pair of dimension versions, with natural keys and version numbers
    alongside the surrogate keys. Each row carries the full amount, so filter on versions before summing to
    avoid double counting.
    """
    return _build_fact_with_versions(spark, source_dir, location, core.FACT_PAYMENT)


def fact_rental(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Build the rental fact table, including the amount paid, against the full inventory and staff history.

    Returns one row per rental and pair of dimension versions, with natural keys and version numbers
    alongside the surrogate keys.
    """
    return _build_fact_with_versions(spark, source_dir, location, core.FACT_RENTAL)


def fact_payment_point_in_time(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Build a point-in-time payment fact table that is safe to sum, with one version per dimension for each payment.

    Returns one row per distinct payment covered by the date dimension. A version is null if none was valid
    at the time.
    """
    release = _load_with_history(
        spark, source_dir, location, point_in_time.rebuild_payments
    )
    return release.read(core.FACT_PAYMENT_POINT_IN_TIME).drop(
        "rental_date", "inventory_fk", "staff_fk"
    )


def fact_rental_point_in_time(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Build a point-in-time rental fact table that is safe to count, with inventory and staff as of checkout.

    Returns one row per rental whose start date is in the date dimension. A version is null if none was valid
    at the time.
    """
    release = _load_with_history(
        spark, source_dir, location, point_in_time.rebuild_rentals
    )
    return release.read(core.FACT_RENTAL_POINT_IN_TIME).drop(
        "rental_date", "inventory_fk", "staff_fk"
    )


def update_core(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    run_ts: datetime = LOAD_TIME,
) -> DataFrame:
    """Run the core phase of a load, which reads only warehouse tables and does not query the sources.

    The dimensions are first backfilled from the snapshots, and staging is populated as in ``update_staging``.
    Returns one row per refreshed table with the number of rows added and closed.
    """
    warehouse = Warehouse.new(spark, location)
    sources = Sources.in_folder(spark, source_dir)
    seed_watermark_log(warehouse, sources["load_log"])
    with warehouse.draft() as setup_draft:
        run_concurrently(
            spark,
            lambda: backfill_dimensions(setup_draft, sources, include_current=False),
            lambda: stage(setup_draft, sources, run_ts),
        )
    with warehouse.draft() as draft:
        refresh_core(draft)
    return summaries.summarize_core(draft.base, warehouse.release())


def full_load_first(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    run_ts: datetime = LOAD_TIME,
) -> DataFrame:
    """Run the initial load and publish the star schema, using only the current sources.

    Each inventory item and staff member gets a single version. Returns the payment fact with film title and city.
    """
    warehouse = Warehouse.new(spark, location)
    full_load(warehouse, Sources.in_folder(spark, source_dir), run_ts)
    payments = with_dimension_columns(
        warehouse.release(),
        core.FACT_PAYMENT,
        ["inventory_id", "title", "is_active AS disc_active"],
        ["staff_id", "city_name", "is_active AS staff_active"],
    )
    key_columns = [
        "payment_pk",
        "payment_id",
        "payment_date_fk",
        "inventory_id",
        "staff_id",
    ]
    return payments.select(
        *key_columns, "amount", "title", "city_name", "disc_active", "staff_active"
    )


def full_load_incremental(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    run_ts: datetime = LOAD_TIME,
) -> DataFrame:
    """Replay the load history by running a full load for each snapshot, then one for the current tables.

    Each run starts from the previous run's release. Returns one row per run and table with its row count,
    active version count and total amount, for reconciliation when migrating from another warehouse.
    """
    warehouse = Warehouse.new(spark, location)
    sources = Sources.in_folder(spark, source_dir)
    run_totals = []
    for run_no, (load_ts, run_sources) in enumerate(
        get_sources_by_run(sources, run_ts), 1
    ):
        full_load(warehouse, run_sources, load_ts)
        table_totals = summaries.compute_table_totals(
            warehouse.release(), (*staging.STAGING_TABLES, *core.CORE_TABLES)
        )
        run_totals.append(table_totals.selectExpr(f"{run_no} AS run_no", "*"))
    return union_all(run_totals)


def full_load_rollback(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    run_ts: datetime = LOAD_TIME,
) -> DataFrame:
    """Run the loads of ``full_load_incremental`` with a unique constraint of one row per staff member.

    A load that violates the constraint is rolled back, and the next one picks up all changes since the last
    published load. Returns one row per run with whether it was published and the state visible to readers
    afterwards. All conflicting staff members are recorded in the warehouse's ``violations``.
    """
    warehouse = Warehouse.new(spark, location)
    sources = Sources.in_folder(spark, source_dir)
    results = []
    strict_options = LoadOptions(
        dimensions=(INVENTORY_DIMENSION, UNIQUE_STAFF_DIMENSION)
    )
    for run_no, (load_ts, run_sources) in enumerate(
        get_sources_by_run(sources, run_ts), 1
    ):
        conflict_count = run_and_count_staff_conflicts(
            partial(full_load, warehouse, run_sources, load_ts, strict_options)
        )
        results.append(
            summaries.summarize_release(warehouse.release()).selectExpr(
                f"{run_no} AS run_no",
                f"{time_literal(load_ts)} AS run_ts",
                f"{conflict_count == 0} AS published",
                f"{conflict_count}L AS conflicting_staff",
                "*",
            )
        )
    return union_all(results)


def warehouse_declarations(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    run_ts: datetime = LOAD_TIME,
) -> DataFrame:
    """Compare warehouses loaded with and without a unique constraint of one row per staff member.

    The ``strict`` and ``history`` warehouses under ``location`` are declared once, both with monthly fact tables.
    Each then runs the earliest load, stages the current sources and refreshes the core tables; these steps get
    only the location and rely on the stored declarations. Returns one row per warehouse and step with whether it
    was published and the state visible to readers afterwards.
    """
    first_run_ts, first_run_sources = get_sources_by_run(
        Sources.in_folder(spark, source_dir), run_ts
    )[0]

    def load_earliest(warehouse_path: str) -> None:
        full_load(Warehouse(spark, warehouse_path), first_run_sources, first_run_ts)

    def stage_current(warehouse_path: str) -> None:
        _stage_tables(spark, source_dir, warehouse_path, staging.SOURCE_TABLES, run_ts)

    def refresh_core_tables(warehouse_path: str) -> None:
        with Warehouse(spark, warehouse_path).draft() as draft:
            refresh_core(draft)

    def run_scenario(name: str, staff_dimension: Dimension) -> DataFrame:
        warehouse = Warehouse.new(spark, location and f"{location}/{name}")
        results = []
        publish_declarations(
            warehouse,
            LoadOptions(
                dimensions=(INVENTORY_DIMENSION, staff_dimension),
                facts=core.MONTHLY_FACTS,
            ),
        )
        for step_no, step in enumerate(
            (load_earliest, stage_current, refresh_core_tables), 1
        ):
            conflict_count = run_and_count_staff_conflicts(
                partial(step, warehouse.location)
            )
            status_exprs = (
                f"{step_no} AS step_no",
                f"{conflict_count == 0} AS published",
                f"{conflict_count}L AS violations",
            )
            results.append(
                get_published_counts(warehouse.release()).selectExpr(
                    f"'{name}' AS warehouse", *status_exprs, "*"
                )
            )
        return union_all(results)

    return union_all(
        run_concurrently(
            spark,
            partial(run_scenario, "strict", UNIQUE_STAFF_DIMENSION),
            partial(run_scenario, "history", STAFF_DIMENSION),
        )
    )


def full_load_restart(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    run_ts: datetime = LOAD_TIME,
) -> DataFrame:
    """Interrupt the current load after the inventory merge, then resume it.

    The second attempt uses only persisted state, as it would after a crash. Returns one row per version of
    each dimension with the number of fact rows that reference it.
    """
    warehouse = Warehouse.new(spark, location)
    sources = Sources.in_folder(spark, source_dir)
    bootstrap_from_snapshots(warehouse, sources)
    interrupted_draft = begin_load(warehouse, run_ts)
    stage(interrupted_draft, sources, run_ts)
    merge_staged(interrupted_draft, INVENTORY_DIMENSION)

    reopened_warehouse = Warehouse(spark, warehouse.location)
    full_load(reopened_warehouse, sources, run_ts)
    return format_validity_bounds(
        summaries.count_version_references(reopened_warehouse.release())
    )


def fact_reset(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    run_ts: datetime = LOAD_TIME,
) -> DataFrame:
    """Truncate both fact tables, for example after a bad source batch, while preserving dimension history.

    An empty warehouse is loaded first. Returns one row per core table with its row counts before and after.
    """
    warehouse = Warehouse(spark, location)
    if not warehouse.release().number:
        full_load(warehouse, Sources.in_folder(spark, source_dir), run_ts)
    with warehouse.draft() as draft:
        reset_facts(draft)
    counts_before, counts_after = (
        summaries.compute_table_totals(release, core.CORE_TABLES).selectExpr(
            "table_name", f"row_count AS {alias}"
        )
        for release, alias in (
            (draft.base, "rows_before"),
            (warehouse.release(), "rows_after"),
        )
    )
    return counts_before.join(counts_after, "table_name")
