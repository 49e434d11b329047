"""Streaming aggregations of the fetch log: service health, outages and date range progress.

Each attempt is counted once however late it arrives, so attempt IDs are never evicted from state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludolake.frames import get_partition_values, union_by_name
from ludolake.functions.dates import as_utc, from_utc, year_month
from ludolake.functions.numbers import ceil_div, sum_or_zero
from ludolake.operators.date_ranges import RANGE_COLUMNS
from ludolake.operators.dedup import deduplicate_within_batches
from ludolake.quality.fetch_log import is_transient_fault
from ludolake.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    TableSpec,
    struct_of,
)
from ludolake.scope import PAGE_SIZE
from ludolake.storage.lake import Lake
from ludolake.storage.table import Table
from ludolake.streaming.runner import StreamRun

OUTAGE_GAP_SECONDS = 60

_FAULTS = struct_of(
    feed=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    faults=LONG,
    max_attempt=LONG,
    month=LONG,
)
_RUN_RANGE = struct_of(year=LONG, run_id=LONG, range_start=DATE, range_end=DATE)
_FETCHED = {"pages_fetched": LONG, "records": LONG}

FETCH_HEALTH = TableSpec(
    "fetch_health",
    struct_of(
        feed=STRING,
        window_start=TIMESTAMP,
        attempts=LONG,
        retries=LONG,
        successes=LONG,
        transient_faults=LONG,
        avg_elapsed_ms=DOUBLE,
        month=LONG,
    ),
    key=("month", "feed", "window_start"),
    partition_by=("month",),
)
FAULT_SLOTS = TableSpec(
    "fault_slots",
    struct_of(*_FAULTS, slot=TIMESTAMP),
    key=("month", "feed", "slot"),
    partition_by=("month",),
)
OUTAGES = TableSpec("outages", _FAULTS, partition_by=("month",))
BLOCK_PROGRESS = TableSpec(
    "block_progress",
    struct_of(
        *_RUN_RANGE,
        block=LONG,
        **_FETCHED,
        total_count=LONG,
        saw_404=BOOLEAN,
        last_request_at=TIMESTAMP,
    ),
    key=(*_RUN_RANGE.names, "block"),
    partition_by=("year",),
)
RANGE_PROGRESS = TableSpec(
    "range_progress",
    struct_of(
        *_RUN_RANGE,
        **_FETCHED,
        pages_needed=LONG,
        state=STRING,
        last_request_at=TIMESTAMP,
    ),
    key=tuple(_RUN_RANGE.names),
    partition_by=("year",),
)


def follow_health(log: DataFrame, lake: Lake, run: StreamRun) -> StreamingQuery:
    """Track attempts, retries, successes, faults and latency per feed in five-minute windows."""
    health_table = lake.table(FETCH_HEALTH)
    window_start = as_utc(F.col("window.start"))
    metrics_df = (
        _deduplicate_attempts(
            log, "feed", "attempt", "http_status", "net_error", "elapsed_ms"
        )
        .groupBy("feed", F.window("event_time", "5 minutes"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if(F.col("http_status") == 200).alias("successes"),
            F.count_if(is_transient_fault()).alias("transient_faults"),
            F.avg("elapsed_ms").alias("avg_elapsed_ms"),
        )
        .withColumns({"window_start": window_start, "month": year_month(window_start)})
    )
    return run.start_updates(metrics_df, health_table.upsert)


def follow_outages(log: DataFrame, lake: Lake, run: StreamRun) -> StreamingQuery:
    """Track outages per feed: sessions of transient faults at most one minute apart.

    Spark's session windows sort all of a feed's faults in one task and cannot update a session
    once it is emitted. Instead, faults are pre-aggregated into tumbling windows (slots) the length
    of the session gap, so each slot belongs to a single outage. The slots are then sessionized,
    starting from the earliest outage that the micro-batch could extend or merge.
    """
    slots = lake.table(FAULT_SLOTS)
    outages = lake.table(OUTAGES)
    slot_counts_df = (
        _deduplicate_attempts(log.filter(is_transient_fault()), "feed", "attempt")
        .groupBy("feed", F.window("event_time", f"{OUTAGE_GAP_SECONDS} seconds"))
        .agg(
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            F.count("*").alias("faults"),
            F.max("attempt").alias("max_attempt"),
        )
        .withColumns(
            {
                "slot": as_utc(F.col("window.start")),
                "month": year_month(F.col("started_at")),
            }
        )
    )
    return run.start_updates(
        slot_counts_df, lambda df: _update_outages(df, slots, outages)
    )


def _update_outages(updates_df: DataFrame, slots: Table, outages: Table) -> None:
    slots.upsert(updates_df)
    cutoff_df = updates_df.groupBy("feed").agg(
        (F.min("started_at") - _outage_gap()).alias("reach")
    )
    existing_df = outages.read().join(cutoff_df, "feed", "left")
    is_reopened = (F.col("ended_at") >= F.col("reach")).eqNullSafe(True)
    # Every recomputed outage begins at the start of a reopened outage or at an updated slot.
    starts_df = union_by_name([existing_df.filter(is_reopened), updates_df])
    months = get_partition_values(starts_df, "month")
    if not months:
        return
    slots_df = (
        slots.read()
        .filter(F.col("month") >= months[0])
        .join(
            starts_df.groupBy("feed").agg(F.min("started_at").alias("restart")), "feed"
        )
        .filter(F.col("started_at") >= F.col("restart"))
    )
    outages.rewrite(
        union_by_name([existing_df.filter(~is_reopened), _sessionize_slots(slots_df)]),
        months,
    )


def _sessionize_slots(slots_df: DataFrame) -> DataFrame:
    # A feed has at most one slot per minute, regardless of its fault count.
    feed_window = Window.partitionBy("feed").orderBy("started_at")
    is_new_outage = (
        F.col("started_at") > F.lag("ended_at").over(feed_window) + _outage_gap()
    )
    return (
        slots_df.withColumn("after_gap", is_new_outage)
        .withColumn("outage", F.count_if("after_gap").over(feed_window))
        .groupBy("feed", "outage")
        .agg(
            *(F.min(name).alias(name) for name in ("started_at", "month")),
            *(F.max(name).alias(name) for name in ("ended_at", "max_attempt")),
            F.sum("faults").alias("faults"),
        )
    )


def _outage_gap() -> Column:
    return F.make_dt_interval(secs=F.lit(OUTAGE_GAP_SECONDS))


def follow_range_progress(
    log: DataFrame, lake: Lake, run: StreamRun, page_size: int = PAGE_SIZE
) -> StreamingQuery:
    """Track pages fetched, pages needed and completion state per run and date range.

    Streaming does not support distinct counts, and collecting a large range's pages into a set
    would create one huge state row. Instead, pages are tracked in 32,768-bit bitmaps whose counts
    are summed.
    """
    block_table = lake.table(BLOCK_PROGRESS)
    progress_table = lake.table(RANGE_PROGRESS)

    def upsert_progress(updates_df: DataFrame) -> None:
        block_table.upsert(updates_df)
        blocks_df = block_table.read(get_partition_values(updates_df))
        affected_df = blocks_df.join(updates_df, _RUN_RANGE.names, "left_semi")
        progress_table.upsert(_range_states(affected_df, page_size))

    is_success = F.col("http_status") == 200
    page_bitmap = F.bitmap_construct_agg(
        F.when(is_success, F.bitmap_bit_position("page"))
    )
    response_cols = ("page", "http_status", "results_count", "total_count")
    block_counts_df = (
        _deduplicate_attempts(
            log.filter(F.col("kind") == "page"),
            "run_id",
            *RANGE_COLUMNS,
            *response_cols,
        )
        .groupBy(
            "run_id", *RANGE_COLUMNS, F.bitmap_bucket_number("page").alias("block")
        )
        .agg(
            F.bitmap_count(page_bitmap).alias("pages_fetched"),
            sum_or_zero(F.when(is_success, F.col("results_count"))).alias("records"),
            F.max(F.when(is_success, F.col("total_count"))).alias("total_count"),
            F.bool_or(F.col("http_status") == 404).alias("saw_404"),
            F.max("requested_at").alias("last_request_at"),
        )
        .withColumn("year", F.year("range_start"))
    )
    return run.start_updates(block_counts_df, upsert_progress)


def _range_states(blocks_df: DataFrame, page_size: int) -> DataFrame:
    fetched = F.sum("pages_fetched")
    total_games = F.max("total_count")
    needed = F.when(total_games.isNotNull(), ceil_div(total_games, page_size))
    state = F.when(fetched >= needed, "complete").when(
        F.bool_or("saw_404"), "cut_short"
    )
    return blocks_df.groupBy(*_RUN_RANGE.names).agg(
        fetched.alias("pages_fetched"),
        F.sum("records").alias("records"),
        needed.alias("pages_needed"),
        state.otherwise("open").alias("state"),
        F.max("last_request_at").alias("last_request_at"),
    )


def _deduplicate_attempts(log: DataFrame, *columns: str) -> DataFrame:
    deduped_df = deduplicate_within_batches(
        log.select("attempt_id", "requested_at", *columns), "attempt_id"
    )
    events_df = deduped_df.withColumn("event_time", from_utc(F.col("requested_at")))
    return events_df.dropDuplicates(["attempt_id", "event_time"])
