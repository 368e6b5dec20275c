"""Edge-case tests for periods and column expressions."""

from datetime import date
from decimal import Decimal

import pytest

from tillroll import Period
from tillroll.functions.dates import (
    calendar_month,
    day_of_week,
    iso_week,
    shift_month,
    week_start,
)
from tillroll.functions.money import (
    growth_rate,
    line_margin,
    safe_divide,
    share,
    to_cents,
)
from tillroll.functions.retail import channel_label, has_card, contains_keyword
from tillroll.functions.sequences import (
    longest_consecutive_run,
    consecutive_diffs,
    twice_median,
)


def evaluate(spark, schema: str, rows: list[tuple], *expressions) -> list[tuple]:
    return list(
        map(tuple, spark.createDataFrame(rows, schema).select(*expressions).collect())
    )


def test_period_supports_inclusive_and_exclusive_end_dates():
    assert Period.until("2020-02-24", "2020-05-03") == Period.through(
        "2020-02-24", "2020-05-02"
    )
    assert Period.until("2020-02-24", "2020-05-03").days == 69
    with pytest.raises(ValueError, match="ends before it starts"):
        Period.until("2020-01-01", "2020-01-01")


def test_period_expands_across_year_boundary():
    period = Period.through("2019-12-27", "2020-01-07")
    assert period.iso_weeks() == [52, 1, 2]
    assert period.whole_weeks() == Period.through("2019-12-23", "2020-01-12")
    assert period.whole_months() == Period.through("2019-12-01", "2020-01-31")
    assert shift_month(date(2020, 1, 31), -13) == date(2018, 12, 1)


def test_date_buckets_at_year_boundary(spark):
    dates = [(date(2019, 12, 29),), (date(2019, 12, 30),), (None,)]
    buckets = iso_week(), week_start(), calendar_month(), day_of_week()
    assert evaluate(spark, "txn_date date", dates, *buckets) == [
        (52, date(2019, 12, 23), 12, 1),
        (1, date(2019, 12, 30), 12, 2),
        (None, None, None, None),
    ]


def test_cards_and_formats_are_not_trimmed_and_keywords_match_literally(spark):
    texts = [(text,) for text in ("S", "O", "S ", " ", "", None, "Сыр 5%.", "сыр 55")]
    expressions = (
        has_card("text"),
        channel_label("text"),
        contains_keyword("СЫР 5%", "text"),
    )
    assert evaluate(spark, "text string", texts, *expressions) == [
        (True, "Offline", False),
        (True, "Online", False),
        (True, None, False),
        (True, None, False),
        (False, None, False),
        (False, None, False),
        (True, None, True),
        (True, None, False),
    ]


def test_money_ratios_are_null_for_invalid_denominators(spark):
    amounts = [
        (Decimal("0.29"), cost)
        for cost in (Decimal("0.58"), Decimal(0), Decimal(-1), None)
    ]
    ratios = [
        ratio_fn("revenue", "cost") for ratio_fn in (safe_divide, share, growth_rate)
    ]
    schema = "revenue decimal(18,2), cost decimal(18,4)"
    assert evaluate(
        spark, schema, amounts, *ratios, line_margin(), to_cents("revenue")
    ) == [
        (0.5, 0.5, -0.5, Decimal("-0.29"), 29),
        (None, None, None, Decimal("0.29"), 29),
        (-0.29, None, None, Decimal("1.29"), 29),
        (None, None, None, None, 29),
    ]


def test_sorted_array_statistics(spark):
    arrays = [([4],), ([1, 2, 4, 5, 6],), ([1, 2, 3, 9],)]
    statistics = consecutive_diffs("v"), twice_median("v"), longest_consecutive_run("v")
    assert evaluate(spark, "v array<int>", arrays, *statistics) == [
        ([], 8, 1),
        ([1, 2, 1, 1], 8, 3),
        ([1, 1, 6], 5, 3),
    ]
