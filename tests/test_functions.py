from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tallyhouse.functions import columns, money, text, times
from tallyhouse.operators import filters
from tallyhouse.sources.inputs import PAYMENTS, POSTINGS
from tests.support import at, day, create_source_df, listed, payment, posting


@pytest.fixture
def value_of(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


@pytest.mark.parametrize(
    "written",
    [
        "2024-01-31 09:05:00.000000",
        "2024-03-10 02:30:00.500000",
        "1969-12-31 23:59:59.000001",
    ],
)
def test_timestamps_preserve_wall_clock_time(value_of, written):
    timestamp = times.timestamp_literal(at(written))
    assert value_of(times.format_timestamp(timestamp)) == written
    assert value_of(times.truncate_to_load_window(timestamp, hours=1)) == at(
        written[:13]
    )


def test_seconds_between_ignores_daylight_saving(value_of):
    start, end = (
        times.timestamp_literal(at(ts))
        for ts in ("2024-03-10 01:00", "2024-03-10 04:00:00.000001")
    )
    assert value_of(times.seconds_between(start, end)) == Decimal("10800.000001")


@pytest.mark.parametrize(
    ("period", "first_day"),
    [
        ("day", "2024-05-15"),
        ("week", "2024-05-13"),
        ("month", "2024-05-01"),
        ("quarter", "2024-04-01"),
    ],
)
def test_truncate_to_period(value_of, period, first_day):
    assert value_of(
        times.truncate_to_period(
            times.timestamp_literal(at("2024-05-15 23:59")), period
        )
    ) == day(first_day)


def test_rejects_unknown_period(spark):
    with pytest.raises(ValueError, match="fortnight"):
        times.truncate_to_period("any", "fortnight")


def test_normalize_code_lowercases_only_ascii_letters(value_of):
    assert value_of(text.normalize_code(lit(" FEE Сбор \u212a "))) == "fee Сбор \u212a"
    assert value_of(text.normalize_code(lit("  "))) is None


def test_regex_match_rejects_trailing_newline(value_of):
    assert not value_of(text.matches(lit("123\n"), "[0-9]+"))


def test_portable_hash_is_md5_prefix(value_of):
    assert value_of(columns.portable_hash(lit(""))) == 0xD41D8CD9


def test_signed_amount_uses_configured_outflow_types(spark):
    posting_types = [" Fee ", "deposit", "", "REFUND"]
    df = create_source_df(
        spark,
        POSTINGS,
        *(
            posting(n, amount=-5, transaction_type=posting_type)
            for n, posting_type in enumerate(posting_types)
        )
    )
    assert [row[1] for row in listed(df, "transaction_id", money.signed_amount())] == [
        5,
        -5,
        -5,
        -5,
    ]
    assert [
        row[1] for row in listed(df, "transaction_id", money.signed_amount(["Refund"]))
    ] == [-5, -5, -5, 5]


def test_watermark_is_inclusive_and_ignores_null_timestamps(spark):
    watermark = "2024-07-01"
    before = "2024-06-30 23:59:59.999999"
    audit_times = [
        (watermark, None),
        (before, watermark),
        (before, before),
        (None, None),
    ]
    df = create_source_df(
        spark,
        POSTINGS,
        *(
            posting(n, created_at=c, updated_at=u)
            for n, (c, u) in enumerate(audit_times)
        )
    )
    assert listed(df.where(filters.changed_since(at(watermark))), "transaction_id") == [
        (0,),
        (1,),
    ]


def test_trailing_years_from_leap_day(spark):
    df = create_source_df(
        spark,
        POSTINGS,
        posting(1, "2022-02-27 23:59"),
        posting(2, "2022-02-28"),
        posting(3, "2030-01-01"),
    )
    assert listed(
        df.where(filters.within_trailing_years(day("2024-02-29"), 2)), "transaction_id"
    ) == [(2,), (3,)]


def test_lookback_includes_late_corrections(spark):
    df = create_source_df(
        spark,
        PAYMENTS,
        payment(1, "2025-03-18"),
        payment(2, "2025-03-17", updated_at="2025-03-17 23:59"),
        payment(3, "2020-01-01", updated_at="2025-03-18"),
    )
    assert listed(
        df.where(filters.within_lookback(day("2025-04-01"))), "payment_id"
    ) == [(1,), (3,)]
