from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import raise_error

from keepsight.core.runtime import create_local_dataframe
from keepsight.functions import coercion
from keepsight.functions.arithmetic import percent
from keepsight.functions.coercion import (
    coerce_columns,
    coerce_booleans,
    coerce_timestamps,
    to_integer,
    to_real,
)
from keepsight.functions.names import array_literal


def apply_conversion(spark, convert, values, dtype="string"):
    df = create_local_dataframe(spark, zip(values), f"value {dtype}")
    return [row.value for row in convert(df, ["value", "absent"]).collect()]


def test_only_true_1_and_yes_coerce_to_true(spark):
    truthy = [
        "True",
        "1",
        "yes",
        "\tYES\n",
        "\N{NO-BREAK SPACE}true\N{IDEOGRAPHIC SPACE}",
    ]
    falsy = [
        " false ",
        "0",
        "no",
        None,
        "unknown",
        "",
        "t",
        "y",
        "2",
        "1.0",
        "true true",
    ]
    assert apply_conversion(spark, coerce_booleans, truthy + falsy) == [True] * len(
        truthy
    ) + [False] * len(falsy)


def test_coerce_booleans_handles_non_string_columns(spark):
    assert apply_conversion(spark, coerce_booleans, [True, False, None], "boolean") == [
        True,
        False,
        False,
    ]
    assert apply_conversion(spark, coerce_booleans, [1, 2, None], "bigint") == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_valid_timestamps_preserve_wall_clock_time_in_any_time_zone(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    texts = [
        "2024-02-29",
        " 2024-03-10 02:30:00\n",
        "2024-11-03T01:30:59",
        "\N{EM SPACE}0001-01-01",
    ]
    expected = [
        datetime(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30, 59),
        datetime.min,
    ]
    assert apply_conversion(spark, coerce_timestamps, texts) == expected
    assert apply_conversion(spark, coerce_timestamps, [date(2024, 3, 10)], "date") == [
        datetime(2024, 3, 10)
    ]


def test_invalid_timestamps_become_null(spark):
    out_of_range = [
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
    ]
    malformed_dates = [
        None,
        "",
        "junk",
        "03/14/2024",
        "2024",
        "2024-1-5",
        "2024-01-1 ",
        "2024-01-1T",
        "02024-1-01",
    ]
    unsupported_times = [
        "2024-01-01 10:00",
        "2024-01-01 10:00:00.5",
        "2024-01-01 10:00:00Z",
        "2024-01-01 10:00:0Z",
    ]
    assert set(
        apply_conversion(
            spark, coerce_timestamps, out_of_range + malformed_dates + unsupported_times
        )
    ) == {None}


def test_custom_formats_are_tried_in_order_and_reject_invalid_timestamps(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    formats = ["MM/DD/YYYY", "DD/MM/YYYY", "DD.MM.YYYY hh:mm", "YYYY-MM-DDThh:mm:ss"]
    coerce_with_formats = partial(coerce_timestamps, formats=formats)
    valid = {
        "03/04/2024": datetime(2024, 3, 4),
        "\N{EM SPACE}14/03/2024\n": datetime(2024, 3, 14),
        "10.03.2024 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-05T10:15:01.25": datetime(2024, 3, 5, 10, 15, 1, 250_000),
    }
    invalid = [
        None,
        "",
        "3/4/2024",
        "02/30/2024",
        "01/01/0000",
        "10x03x2024 02:30",
        "10.03.2024 24:00",
        "2024-03-05",
    ]
    invalid += [
        "2024-03-05T10:15:60",
        "2024-03-05T10:15:01.",
        "2024-03-05T10:15:01.1234567",
        "0\u0663/04/2024",
    ]
    assert apply_conversion(spark, coerce_with_formats, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    with pytest.raises(ValueError, match="needs YYYY, MM and DD"):
        apply_conversion(
            spark, partial(coerce_timestamps, formats=["yyyy-MM-dd"]), ["2024-03-05"]
        )


def test_numbers_are_parsed_strictly(spark):
    def parse(parser, values, dtype="string"):
        return apply_conversion(
            spark,
            lambda df, columns: coerce_columns(df, dict.fromkeys(columns, parser)),
            values,
            dtype,
        )

    assert parse(to_integer, ["+7", "-007", str(2**63 - 1)]) == [7, -7, 2**63 - 1]
    assert set(parse(to_integer, [str(2**63), "1.0", " 1", "1e2", "", "1\n"])) == {None}
    assert parse(to_real, ["7", "-1.5", "2E-2"]) == [7.0, -1.5, 0.02]
    assert set(parse(to_real, ["1,5", "inf", "NaN", "1d", "0x1p3", "1 "])) == {None}
    assert parse(to_real, [float("nan"), 1.5], "double") == [None, 1.5]


def test_percent_rounds_half_to_even(spark):
    pairs = [(1, 16), (3, 16), (23, 2000), (109, 2000), (1, 3), (0, 0)]
    counts_df = create_local_dataframe(spark, pairs, "part bigint, whole bigint")
    assert [row[0] for row in counts_df.select(percent("part", "whole")).collect()] == [
        6.2,
        18.8,
        1.2,
        5.4,
        33.3,
        None,
    ]


def test_array_literal_preserves_values(spark):
    numbers = [0.1 + 0.2, -1e-300, 5e300, 1 / 3]
    texts = ["", "it's", '"', "\\", "${spark.app.name}", "\N{ROCKET}\n"]
    row = (
        spark.range(1)
        .select(
            array_literal(numbers, "array<double>"),
            array_literal(texts, "array<string>"),
        )
        .first()
    )
    assert tuple(row) == (numbers, texts)


def test_common_boolean_strings_skip_regex_matching(spark, monkeypatch):
    monkeypatch.setattr(
        coercion,
        "is_spelled",
        lambda text, spellings: raise_error(text).cast("boolean"),
    )
    assert (
        apply_conversion(
            spark, coerce_booleans, ["True", "1", "YES", "false", "0", "No"]
        )
        == [True] * 3 + [False] * 3
    )
