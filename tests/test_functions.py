import csv
import datetime
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spindlecast.functions import csv_text, day_sets, draws, horizons
from tests.support import collect_as_dict, collect_rows, make_df


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\Ж', max_size=5), min_size=1, max_size=6), min_size=30
    )
)
def test_split_fields_round_trips_quoted_csv(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines_df = make_df(
        spark, "line string", [(line,) for line in buffer.getvalue().splitlines()]
    )
    fields_df = lines_df.select(
        csv_text.split_fields("line"), csv_text.count_fields("line")
    )
    assert collect_rows(fields_df) == [(fields, len(fields)) for fields in records]


def test_split_fields_handles_blank_lines_unclosed_quotes_and_long_lines(spark):
    # Synthetic malformed lines.
    expected = {
        "": [""],
        'a,"b, c': ["a", "b, c"],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    }
    lines_df = make_df(spark, "line string", [(line,) for line in expected])
    assert collect_as_dict(lines_df, "line", csv_text.split_fields("line")) == expected


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("sql_type", "expected"),
    [
        (
            "bigint",
            {"7": 7, "-1.0": -1, "4.001239998464e+12": 4001239998464, "1.5": None},
        ),
        (
            "bigint",
            {"9007199254740993.0": 2**53 + 1, "1e30": None, "15e-1": None, "n/a": None},
        ),
        ("int", {"1.0": 1, "4e12": None, "": None}),
        ("double", {"1.5": 1.5, "NaN": None, "n/a": None}),
        (
            "date",
            {
                "2024-02-29": datetime.date(2024, 2, 29),
                "2023-02-29": None,
                "2024": None,
            },
        ),
        ("string", {" 007 ": " 007 ", "": None}),
    ],
)
def test_parse_cell_casts_losslessly_or_returns_null(spark, sql_type, expected, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    cells_df = session.range(1).select(F.explode(F.lit(list(expected))).alias("cell"))
    assert (
        collect_as_dict(
            cells_df, "cell", F.expr(csv_text.parse_cell_sql("cell", sql_type))
        )
        == expected
    )


def test_quarter_upper_bounds_are_inclusive(spark):
    days = [-5.0, 0.0, 90.0, 90.01, 180.0, 270.0, 270.5, 360.0, 360.01, math.nan, None]
    quarters_df = make_df(spark, "days double", [(value,) for value in days]).select(
        horizons.days_to_quarter("days").alias("quarter")
    )
    assert [row.quarter for row in quarters_df.collect()] == [
        1,
        1,
        1,
        2,
        2,
        3,
        4,
        4,
        None,
        None,
        None,
    ]
    label_col = horizons.interval_label("quarter", horizons.ENGLISH_LABELS)
    labels = collect_as_dict(quarters_df.distinct(), "quarter", label_col)
    assert (labels[1], labels[4], labels[None]) == (
        "0-3 months",
        "10-12 months",
        "over 12 months",
    )


def test_dates_round_trip_through_bitmask(spark):
    dates_df = spark.range(-130, 130).selectExpr("date_from_unix_date(int(id)) AS date")
    blocks_df = dates_df.select("date", day_sets.day_block_index().alias("block"))
    bounds_df = blocks_df.select(
        "date",
        day_sets.earliest_day("block", day_sets.day_bitmask()),
        day_sets.latest_day("block", day_sets.day_bitmask()),
    )
    assert all(date == first == last for date, first, last in bounds_df.collect())


def test_split_and_fold_assignments_are_proportional_and_independent(spark):
    key = F.col("id").cast("string")
    group_counts = (
        spark.range(100_000)
        .groupBy(
            draws.assign_split(key),
            *(draws.assign_fold(key, 3, repeat) for repeat in (1, 2)),
        )
        .count()
        .collect()
    )
    assert len(group_counts) == 18
    for split, _, _, count in group_counts:
        expected = 100_000 * (0.2 if split == "test" else 0.8) / 9
        assert abs(count - expected) < 4 * math.sqrt(expected)
