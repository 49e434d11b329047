from datetime import date, datetime

from pyspark.sql import functions as F

from ludolake.functions import dates, numbers, pages
from tests.builders import frame


def evaluate(spark, column_fn, data_type: str, values) -> dict:
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_release_date_parses_only_complete_valid_dates(spark):
    invalid_dates = [
        None,
        "",
        "TBA",
        "2020",
        "2020-03",
        "2020-02-30",
        "05/03/2020",
        "0000-01-01",
    ]
    invalid_dates += [
        " 2020-03-05",
        "2020-03-05\n",
        "2020-03-05T10:00:00",
        "２０２０-03-05",
    ]
    expected = dict.fromkeys(["2020-03-05", "2020-3-5"], date(2020, 3, 5))
    expected |= dict.fromkeys(invalid_dates)
    assert evaluate(spark, dates.release_date, "string", expected) == expected


def test_bisect_date_range_assigns_extra_day_to_left_half(spark):
    def get_split_boundaries(end):
        left, right = dates.bisect_date_range(F.lit(date(2020, 1, 1)), end)
        return F.array(left.range_end, right.range_start)

    expected = {
        date(2020, 1, 2): [date(2020, 1, 1), date(2020, 1, 2)],
        date(2020, 1, 3): [date(2020, 1, 2), date(2020, 1, 3)],
        date(2020, 12, 31): [date(2020, 7, 1), date(2020, 7, 2)],
    }
    assert evaluate(spark, get_split_boundaries, "date", expected) == expected


def test_utc_conversion_ignores_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30, 0, 7)
    round_trip = evaluate(
        spark,
        lambda timestamp: dates.as_utc(dates.from_utc(timestamp)),
        "timestamp_ntz",
        [dst_gap_timestamp],
    )
    assert round_trip == {dst_gap_timestamp: dst_gap_timestamp}


def test_ceil_div_rounds_up_without_precision_loss(spark):
    expected = {
        None: 0,
        -50: 0,
        0: 0,
        40: 1,
        41: 2,
        9000: 225,
        40 * 2**54 + 1: 2**54 + 1,
    }
    assert (
        evaluate(spark, lambda n: numbers.ceil_div(n, 40), "bigint", expected)
        == expected
    )


def test_whole_number_returns_null_for_fractions_and_overflow(spark):
    expected = {80.0: 80, 80.5: None, None: None, 1e300: None}
    assert evaluate(spark, numbers.whole_number, "double", expected) == expected


def test_page_numbers_are_zero_padded_without_truncation(spark):
    feed_prefix = pages.feed_path(F.lit(2020), F.lit(None))
    range_prefix = pages.range_path(
        feed_prefix, F.lit(date(2020, 1, 1)), F.lit(date(2020, 7, 1))
    )
    assert evaluate(
        spark, lambda page: pages.page_path(range_prefix, page), "bigint", [7, 1000]
    ) == {
        7: "year=2020/games_20200101_20200701_007.json",
        1000: "year=2020/games_20200101_20200701_1000.json",
    }


def test_redacts_only_key_query_parameter(spark):
    # These are dummy access keys.
    expected = {
        '"/?key=abc&page=2"': '"/?key=REDACTED&page=2"',
        '"/?page=2&key=abc", "é"': '"/?page=2&key=REDACTED", "é"',
        "?key=": "?key=REDACTED",
        "?key=cut\noff": "?key=REDACTED",
        "?monkey=1 key=2": "?monkey=1 key=2",
        "": "",
    }
    assert evaluate(spark, pages.redact_access_key, "string", expected) == expected
