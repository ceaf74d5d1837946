import hashlib
import json
import sys
from datetime import date, datetime
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.functions import derived, json_values, money, text, utc
from orderloom.operators.scoring import segment
from tests.builders import at
from tests.compare import rows


@pytest.fixture
def evaluate(spark):
    """Apply a column function to parallel lists of arguments."""

    def apply(function, *arguments):
        columns = {f"argument_{n}": values for n, values in enumerate(arguments)}
        df = spark.createDataFrame(
            pa.table({"position": range(len(arguments[0])), **columns})
        )
        return [
            value
            for _, value in rows(
                df.select("position", function(*map(F.col, columns)).alias("value"))
            )
        ]

    return apply


@pytest.fixture
def read_json(evaluate):
    def apply(function, values):
        records = [json.dumps({"value": value}) for value in values]
        return evaluate(lambda record: function(F.parse_json(record), "value"), records)

    return apply


def test_round_money_scales_before_rounding_half_to_even(evaluate):
    assert evaluate(
        money.round_money, [0.11499999999999999, 0.34500000000000003, 0.545]
    ) == [0.12, 0.34, 0.55]
    amounts = np.outer(
        np.arange(1, 4001) / 100, [0.05, 0.0725, 0.1, 0.125, 0.25]
    ).ravel()
    assert evaluate(money.round_money, amounts) == np.round(amounts, 2).tolist()


def test_non_finite_values_become_null(evaluate):
    assert evaluate(money.finite, [1.5, nan, inf, -inf, None]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(money.whole_cents, [1.5, nan, inf, None]) == [150, None, None, None]


@pytest.mark.parametrize("amount", [1e17, -1e308])
def test_whole_cents_raises_on_overflow(evaluate, amount):
    with pytest.raises(PySparkException, match="too many cents"):
        evaluate(money.whole_cents, [1.5, amount])


def test_discount_ratio_rounds_to_four_decimals_and_is_zero_for_zero_gross(evaluate):
    assert evaluate(money.discount_ratio, [13.0, 5.0], [160.0, 0.0]) == [0.0812, 0.0]


def test_free_shipping_threshold_is_inclusive(evaluate):
    assert evaluate(money.shipping_cost, [3, 3], [299.99, 300.0]) == [6.49, 0.0]


def test_segment_lower_bounds_are_inclusive(evaluate):
    assert evaluate(segment, [39.99, 40.0, 69.99, 70.0]) == [
        "Low",
        "Medium",
        "Medium",
        "High",
    ]


def test_stable_hash_is_md5_prefix_of_concatenated_inputs(evaluate):
    ids = [0, -4, 5, 2**62 + 1]
    expected = [
        int.from_bytes(hashlib.md5(f"x|{n}|{n}".encode()).digest()[:4], "big")
        for n in ids
    ]
    assert evaluate(lambda n: derived.stable_hash("x", n, n), ids) == expected
    assert evaluate(
        lambda a, b: derived.stable_hash("order_ts", a, b), [5.0], [9.0]
    ) == [1857129290]


def test_fields_are_derived_deterministically_from_ids(evaluate):
    assert evaluate(derived.order_timestamp, [5], [9]) == [datetime(2025, 6, 15, 1, 9)]
    assert evaluate(derived.signup_date, [10], [at("2025-04-05T23:59")]) == [
        date(2024, 8, 23)
    ]
    assert evaluate(derived.payment_details, [11], [7]) == [
        {
            "payment_method": "cash_on_delivery",
            "payment_status": "paid",
            "transaction_id": "TXN-31450224",
        }
    ]


def test_varied_quantity_and_discount_stay_within_bounds(evaluate):
    ids = list(range(200))
    assert set(evaluate(derived.varied_quantity, [5] * 100 + [-3] * 100, ids)) == {
        1,
        4,
        5,
        6,
    }
    assert set(evaluate(derived.varied_discount, [0.1] * 100 + [50.0] * 100, ids)) == {
        0.0,
        0.1,
        0.35,
        0.6,
        35.0,
    }


def test_name_cleaning_handles_all_unicode_whitespace(evaluate):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    padded = [f"{space}a{space}{space}b{space}" for space in whitespace] + ["​a​"]
    assert evaluate(text.squeeze, padded) == [" ".join(name.split()) for name in padded]
    assert evaluate(text.trimmed_name, [*padded, None]) == [
        *(name.strip() for name in padded),
        "",
    ]
    assert evaluate(text.full_name, ["A\t", None, None], [" b", "b", None]) == [
        "A b",
        "b",
        "",
    ]


def test_emails_are_lowercased_but_not_trimmed(evaluate):
    assert evaluate(text.clean_email, [" É@X.example", None]) == [" é@x.example", ""]
    assert evaluate(text.email_domain, ["a@b@c", "plain", "a@"]) == ["c", "plain", ""]


def test_utc_date_parts_ignore_session_time_zone(evaluate):
    timestamps = [at("2025-01-31T23:59:59.999999"), at("1969-12-31T23:59:59.500")]
    assert evaluate(utc.utc_date, timestamps) == [date(2025, 1, 31), date(1969, 12, 31)]
    assert evaluate(utc.utc_month, timestamps) == [date(2025, 1, 1), date(1969, 12, 1)]
    assert evaluate(utc.utc_hour, timestamps) == [23, 23]
    assert evaluate(utc.hour_start, timestamps) == [
        datetime(2025, 1, 31, 23),
        datetime(1969, 12, 31, 23),
    ]


def test_parse_object_accepts_only_a_single_valid_json_object(evaluate):
    # Synthetic documents, deliberately malformed for this test.
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":1}',
        '{"a":1},{"a":1}',
        '[{"a":1}]',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1',
    ]
    malformed += [
        "{'a':1}",
        '{"b":NaN,"a":1}',
        '{"b":[1,,2],"a":1}',
        '{"a":01}',
        "null",
        "",
        None,
    ]
    parsed = evaluate(
        lambda document: json_values.parse_object(document, "struct<a int>"),
        [' {"a":1}\n', *malformed],
    )
    assert parsed == [{"a": 1}] + [None] * len(malformed)


def test_json_integers_are_truncated_without_precision_loss(read_json):
    valid_values = ["3", " 3 ", 3.7, "-3.7", 2**63 - 1, str(-(2**63)), 1e18]
    assert read_json(json_values.integer_at, valid_values) == [
        3,
        3,
        3,
        -3,
        2**63 - 1,
        -(2**63),
        10**18,
    ]
    high_precision_values = [
        "0." + "9" * 40,
        "9" * 30 + "e-29",
        f"{2**63 - 1}.{'9' * 25}",
        "0." + "0" * 25 + "19e26",
    ]
    assert read_json(json_values.integer_at, high_precision_values) == [
        0,
        9,
        2**63 - 1,
        1,
    ]
    assert set(
        read_json(
            json_values.integer_at, [2**63, 1e300, "x", "", "1_0", None, True, [1]]
        )
    ) == {None}


def test_json_numbers_distinguish_missing_from_malformed(read_json):
    values = [2.5, " 2.5 ", "", None, "n/a", "1d", "NaN", "0x1p3", {}]
    assert read_json(json_values.number_at, values) == [2.5, 2.5] + [None] * 7
    assert (
        read_json(json_values.is_malformed_number, values) == [False] * 4 + [True] * 5
    )


def test_json_timestamps_parse_as_iso_8601_and_default_to_utc(read_json):
    values = [
        "2025-03-09T07:05:00",
        "2025-03-09T07:05:00Z",
        "2025-03-09T12:35:00+05:30",
        "2025-03-09 02:05:00.0-0500",
    ]
    values += ["2025-03-09T07:05", "2025-03-09T07:05Z", "2025-03-09T09:05+02"]
    assert set(read_json(json_values.timestamp_at, values)) == {
        datetime(2025, 3, 9, 7, 5)
    }
    assert set(
        read_json(json_values.timestamp_at, ["2025-02-30T00:00:00Z", "2025", "now", 7])
    ) == {None}
    assert read_json(json_values.date_at, ["2024-02-29", "2025-02-29", "2025"]) == [
        date(2024, 2, 29),
        None,
        None,
    ]


def test_null_value_is_not_a_missing_key(evaluate):
    records = ['{"a":null,"b":1}', '{"A":1,"c":{"b":1}}', '"{\\"a\\":1}"']
    assert evaluate(
        lambda record: json_values.missing_keys(F.parse_json(record), "ab"), records
    ) == ["", "a,b", "a,b"]
