from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from curbline.feeds import FHV, GREEN, LAST_CSV_YEAR, YELLOW, feed_named, file_name
from curbline.months import Month, month_due, monthly_run_dates

months = st.builds(Month, st.integers(1900, 2200), st.integers(1, 12))


@given(months, st.integers(0, 300))
def test_month_shift_and_range_are_consistent(month, offset):
    month_range = month.through(month.shift(offset))
    assert len(month_range) == offset + 1
    assert month_range == sorted(set(month_range))
    assert month_range[-1].shift(-offset) == month
    assert Month.parse(str(month)) == month


def test_reversed_month_range_is_empty():
    assert Month(2022, 3).through(Month(2022, 2)) == []


def test_rejects_invalid_month_number():
    with pytest.raises(ValueError):
        Month(2022, 13)


@pytest.mark.parametrize(
    ("run_date", "due"),
    [("2022-01-01", "2021-11"), ("2022-01-31", "2021-11"), ("2022-04-30", "2022-02")],
)
def test_due_month_is_two_months_before_run_date(run_date, due):
    assert month_due(date.fromisoformat(run_date)) == Month.parse(due)


def test_run_dates_start_at_first_month_boundary():
    assert monthly_run_dates(date(2019, 1, 2), date(2019, 3, 1)) == [
        date(2019, 2, 1),
        date(2019, 3, 1),
    ]


def test_file_name_zero_pads_month_and_selects_extension_by_year():
    assert file_name(GREEN, Month(2021, 9)) == "green_tripdata_2021-09.parquet"
    assert (
        file_name(YELLOW, Month(2010, 12), LAST_CSV_YEAR)
        == "yellow_tripdata_2010-12.csv"
    )
    assert (
        file_name(YELLOW, Month(2011, 1), LAST_CSV_YEAR)
        == "yellow_tripdata_2011-01.parquet"
    )


def test_feed_lookup_by_name():
    assert feed_named("fhv") is FHV
    with pytest.raises(ValueError, match="unknown dataset"):
        feed_named("purple")
