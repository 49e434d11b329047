"""Audits of the fetch log, which has one row per HTTP attempt and may contain duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludolake.functions.numbers import sum_or_zero
from ludolake.functions.pages import feed_path, is_page, page_path, range_path
from ludolake.operators.date_ranges import RANGE_COLUMNS
from ludolake.operators.dedup import last_per_key
from ludolake.operators.salting import salted_join
from ludolake.sources.client import TRANSIENT_STATUSES, RetryPolicy

TRANSIENT_NET_ERRORS = ("timeout", "connection")


def is_transient_fault() -> Column:
    """Return whether a logged attempt failed with a retryable error. Never null."""
    is_net_error = F.col("net_error").isin(*TRANSIENT_NET_ERRORS)
    return F.coalesce(
        F.col("http_status").isin(*TRANSIENT_STATUSES), is_net_error, F.lit(False)
    )


def deduplicate_attempts(log: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` with one row per ``attempt_id``. Rows sharing an id are exact duplicates."""
    return log.select("attempt_id", *columns).distinct()


def summarize_runs(log: DataFrame) -> DataFrame:
    """Count completed page requests, pages, records, and visited and planned ranges per run.

    A range counts as planned if its probe found games and it was not bisected. Bisection probes a
    shorter range with the same start, so only the shortest probed range per start date can count.
    """
    attempts = deduplicate_attempts(
        log,
        "run_id",
        "kind",
        *RANGE_COLUMNS,
        "http_status",
        "total_count",
        "results_count",
    )
    is_page_request = F.col("kind") == "page"
    is_probe = F.col("kind") == "probe"
    is_ok = F.col("http_status") == 200
    range_stats = attempts.groupBy("run_id", *RANGE_COLUMNS).agg(
        F.count_if(is_page_request & F.col("http_status").isin(200, 404)).alias(
            "requests"
        ),
        F.count_if(is_page_request & is_ok).alias("pages"),
        sum_or_zero(F.when(is_page_request & is_ok, F.col("results_count"))).alias(
            "records"
        ),
        (F.count_if(is_probe) > 0).alias("probed"),
        (F.count_if(is_probe & is_ok & (F.col("total_count") > 0)) > 0).alias(
            "has_games"
        ),
    )
    start_window = Window.partitionBy("run_id", "range_start")
    min_probed_end = F.min(F.when(F.col("probed"), F.col("range_end"))).over(
        start_window
    )
    return (
        range_stats.withColumn(
            "planned", F.col("has_games") & (F.col("range_end") == min_probed_end)
        )
        .groupBy("run_id")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("requests", "pages", "records")
            ),
            F.count_if(F.col("requests") > 0).alias("ranges_visited"),
            F.count_if("planned").alias("ranges_planned"),
        )
    )


def summarize_requests(log: DataFrame, retry: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Aggregate attempts into one row per request, taking the outcome from the last attempt.

    The ``outcome`` is ``ok``, ``range_end`` (404 on a page request), ``open`` (transient fault with
    retries left), ``exhausted`` (transient fault with no retries left) or ``failed``.
    """
    request_key = ["run_id", "kind", *RANGE_COLUMNS, "page"]
    last_attempt_columns = ["attempt", "http_status", "net_error"]
    requests = last_per_key(
        deduplicate_attempts(log, *request_key, *last_attempt_columns, "elapsed_ms"),
        request_key,
        ["attempt", "attempt_id"],
        last_attempt_columns,
        attempts=F.count("*"),
        elapsed_ms=F.sum("elapsed_ms"),
    )
    attempt = F.col("attempt")
    status = F.col("http_status")
    outcome = (
        F.when(status == 200, "ok")
        .when((status == 404) & (F.col("kind") == "page"), "range_end")
        .when(~is_transient_fault(), "failed")
        .when(attempt > retry.retries, "exhausted")
        .otherwise("open")
    )
    backoff_steps = F.shiftright(attempt * (attempt - 1), 1)
    return requests.select(
        *request_key,
        "attempts",
        outcome.alias("outcome"),
        (backoff_steps * retry.step_seconds).alias("waited_seconds"),
        "elapsed_ms",
    )


def reconcile_pages(log: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile stored pages with those fetched by the latest run of each feed and year.

    A page is ``current`` if it was fetched and is stored, ``missing`` if it was only fetched, and
    ``stale`` if it is only stored.
    """
    latest_runs = last_per_key(
        log, ["feed", "year"], ["requested_at", "run_id"], ["run_id"]
    )
    range_prefix = range_path(
        feed_path(F.year("range_start"), F.col("feed")), *map(F.col, RANGE_COLUMNS)
    )
    fetched = log.filter(
        (F.col("kind") == "page") & (F.col("http_status") == 200)
    ).select(
        *latest_runs.columns, page_path(range_prefix, F.col("page")).alias("file_path")
    )
    expected = (
        salted_join(fetched, latest_runs, latest_runs.columns)
        .groupBy("file_path")
        .agg(F.lit(True).alias("expected"))
    )
    stored = files.filter(is_page(F.col("file_path"))).select("file_path", "landed_at")
    state = (
        F.when(F.col("expected").isNull(), "stale")
        .when(F.col("landed_at").isNull(), "missing")
        .otherwise("current")
    )
    joined = expected.join(stored, "file_path", "full")
    return joined.select("file_path", state.alias("state"), "landed_at")
