"""Unit tests for column expressions."""

import hashlib
import json
from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit

from claimhouse.functions.amounts import claim_count, claim_total
from claimhouse.functions.dates import parse_date_lenient, parse_date
from claimhouse.functions.hashes import fingerprint, hash_identifier
from claimhouse.functions.text import replace_special_characters
from claimhouse.schema import RECORD_SCHEMA
from tests.awkward import INT_MAX
from tests.support import configured, frame, make_record


def evaluate(spark, expression, values, schema="value string"):
    df = spark.createDataFrame([(value,) for value in values], schema)
    return [result for (result,) in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_valid_year_first_dates(spark, ansi):
    valid_dates = [
        "2023-03-05",
        "2023-3-5",
        " 2023-03-05 ",
        "2023-03-05 23:59:59",
        "2023-03-05T10:00",
    ]
    invalid_dates = [
        None,
        "",
        "2023",
        "2023-03",
        "2023-02-30",
        "05-03-2023",
        "2023/03/05",
        "2023-03-05x",
        "٢٠٢٣-03-05",
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(spark, parse_date("value"), valid_dates + invalid_dates)
    assert actual == len(valid_dates) * [date(2023, 3, 5)] + len(invalid_dates) * [None]


def test_parse_date_lenient_assumes_day_first_and_rejects_invalid_dates(spark):
    actual = evaluate(
        spark,
        parse_date_lenient("value"),
        ["05-03-2023", "2023/3/5 10:00", "31-02-2023", "2023/3-5", "5/3/23"],
    )
    assert actual == [date(2023, 3, 5), date(2023, 3, 5), None, None, None]


def test_special_characters_are_replaced_with_one_space_per_code_point(spark):
    actual = evaluate(
        spark,
        replace_special_characters("value"),
        [None, "", "-5", "a\U0001f3e0b", "e\u0301\n", " A1 "],
    )
    assert actual == [None, "", " 5", "a b", "e  ", " A1 "]


def test_identifier_hash_is_sha256_of_salt_and_untrimmed_text(spark):
    values = ["", " é ", "NA"]
    actual = evaluate(
        spark, hash_identifier(col("value"), lit("pepper")), [*values, None]
    )
    assert actual == [
        *(hashlib.sha256(f"pepper{value}".encode()).hexdigest() for value in values),
        None,
    ]


def test_claim_aggregates_count_nulls_and_do_not_overflow(spark):
    claim_arrays = [None, [], [None], [INT_MAX, None, INT_MAX]]
    actual = evaluate(
        spark, array(claim_count(), claim_total()), claim_arrays, "claims array<int>"
    )
    assert actual == [[0, 0], [0, 0], [1, 0], [3, 2 * INT_MAX]]


def test_fingerprint_distinguishes_nulls_and_value_boundaries(spark):
    near_duplicates = [
        *[
            make_record(claims=claims)
            for claims in (None, [], [None], [None, 1], [1, None], [1], [1, 2], [12])
        ],
        *[
            make_record(revenue=revenue)
            for revenue in (None, {}, {"revenue_amt": 0}, {"revenue_id": 0})
        ],
        make_record(day=None, month=3),
        make_record(day=3, month=None),
        make_record(age_group="ab", city="c"),
        make_record(age_group="a", city="bc"),
        make_record(city=""),
        make_record(city=None),
    ]
    assert frame(spark, 2 * near_duplicates).select(
        *fingerprint(RECORD_SCHEMA)
    ).distinct().count() == len(near_duplicates)
