"""Tests for column expressions and amount cleaning, using Python as the reference."""

import math
import re
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect_rows
from tillstock.functions import dates, numbers, text
from tillstock.functions.charsets import decode_as, is_valid_in
from tillstock.operators.amounts import clean_amounts
from tillstock.runtime.literals import create_literal_df


def evaluate(spark, expression, data_type, values):
    df = create_literal_df(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in collect_rows(df.select(expression))]


def assert_maps(spark, expression, data_type, expected: dict):
    assert (
        dict(zip(expected, evaluate(spark, expression, data_type, expected)))
        == expected
    )


def test_safe_ratio_returns_zero_for_invalid_denominator(spark):
    cases = {"4": 0.25, "0": 0.0, None: 0.0, "many": 0.0, "-2": -0.5}
    assert_maps(spark, numbers.safe_ratio("1", "v"), "string", cases)


def test_doubles_round_by_their_binary_value(spark):
    rounded = evaluate(
        spark, numbers.round_double(F.col("v"), 2), "double", [1.015, 2.125, -0.001]
    )
    assert rounded == [1.01, 2.12, 0.0]
    assert math.copysign(1, rounded[2]) == 1


def test_to_cents_rounds_half_to_even(spark):
    amounts = map(Decimal, ["0.005", "0.015", "-0.025", "0.0051"])
    assert evaluate(spark, numbers.to_cents("v"), "decimal(9,4)", amounts) == [
        0,
        0.02,
        -0.02,
        0.01,
    ]


def test_parse_day_accepts_only_valid_iso_dates(spark):
    valid = ["2024-02-29", " 2024-02-29 ", "2024-02-29 23:59:59", "2024-02-29T00:00:00"]
    invalid = [
        None,
        "",
        "2023-02-29",
        "29/02/2024",
        "2024-2-9",
        "2024-02",
        "0000-01-01",
    ]
    invalid += [
        "2024-02-29 24:00:00",
        "2024-02-29 10:00",
        "2024-02-29\n",
        "\t2024-02-29",
    ]
    cases = dict.fromkeys(valid, "2024-02-29") | dict.fromkeys(invalid)
    assert_maps(spark, dates.parse_day("v"), "string", cases)


def test_weekday_names_start_on_monday(spark):
    cases = {0: "Segunda-feira", 6: "Domingo", None: None}
    assert_maps(spark, dates.weekday_name("v"), "int", cases)


def test_seller_label_trims_spaces_only(spark):
    cases = {
        " Ana ": "Ana",
        "ana\t": "ana\t",
        "  ": "Sem Vendedor",
        None: "Sem Vendedor",
    }
    assert_maps(spark, text.seller_label("v"), "string", cases)


def test_reason_matching_ignores_case_but_not_accents(spark):
    raw_df = create_literal_df(
        spark, [("a devolução",), ("DEVOLUCAO",), ("",), (None,)], "v string"
    )
    reasons_df = raw_df.withColumn("reason", text.reason_text("v"))
    actual = collect_rows(
        reasons_df.select(text.reason_contains("reason", "DEVOLUÇÃO"))
    )
    assert actual == [(True,), (False,), (False,), (False,)]


def test_blank_variants_become_placeholders(spark):
    blank = [None, "", " \t\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"]
    non_blank = [" P ", "\N{ZERO WIDTH SPACE}"]
    cases = dict.fromkeys(blank, "007_UNICO") | dict(zip(non_blank, non_blank))
    assert_maps(spark, text.variant_key("v", "'007'"), "string", cases)
    assert evaluate(spark, text.variant_key("v", "v"), "string", [None]) == ["_UNICO"]


def test_text_guard_preserves_nulls(spark):
    assert_maps(
        spark, text.add_text_guard("v"), "string", {"02": "'02", "": "'", None: None}
    )
    assert_maps(
        spark, text.strip_text_guard("v"), "string", {"''P'": "P'", "'": "", None: None}
    )


@pytest.mark.parametrize(
    ("charset", "codec"),
    [
        ("UTF8", "utf-8"),
        ("WIN1252", "cp1252"),
        ("ISO8859_1", "latin-1"),
        ("DOS850", "cp850"),
    ],
)
def test_charset_decoding_matches_python(spark, charset, codec):
    # Synthetic byte strings: every single byte, then overlong, surrogate and truncated UTF-8.
    samples = [bytes([byte]) for byte in range(256)] + [b"", "ação".encode()]
    samples += [b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xe2\x82"]

    def try_decode(raw):
        try:
            return raw.decode(codec)
        except UnicodeDecodeError:
            return None

    decode_expr = F.when(is_valid_in("v", charset), decode_as("v", charset))
    assert_maps(spark, decode_expr, "binary", {raw: try_decode(raw) for raw in samples})


def exact_amount(typed: str | None) -> Decimal:
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    if typed is None or not re.fullmatch(number_pattern, typed):
        return Decimal(0)
    with localcontext(prec=2000):
        rounded = Decimal(typed).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        return rounded if abs(rounded) < 10**16 else Decimal(0)


def clean_amount_values(spark, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"v {data_type}")
    return [row.v for row in clean_amounts(df, ["v", "absent"]).collect()]


def test_amounts_are_rounded_exactly(spark):
    values = [None, "", ".", "-", "e5", "1e", "NaN", "inf", "1,5", "R$ 3", "12d"]
    values += ["1.2.3", "\t1", "\N{ARABIC-INDIC DIGIT ONE}"]
    values += [
        "5.",
        "-.5",
        "+1E2",
        " 007 ",
        "0.005",
        "0.015",
        "-0.025",
        "5e-3",
        "15e-3",
        "0e400",
    ]
    values += [
        "0.005" + "0" * 60 + "1",
        "0.014" + "9" * 60,
        "1" + "0" * 60 + "e-60",
        "1e400",
    ]
    values += [
        "9999999999999999.994",
        "9999999999999999.995",
        "1e16",
        "1e15",
        "0.0006",
        "0.0000",
    ]
    assert clean_amount_values(spark, values) == list(map(exact_amount, values))


def test_extreme_exponents_return_zero(spark):
    assert clean_amount_values(
        spark, ["1e-2147483648", "1e2147483647", "1e" + "9" * 30]
    ) == [0, 0, 0]


def test_clean_amounts_handles_doubles(spark):
    values = [math.nan, math.inf, None, 1e7, 2.675]
    assert clean_amount_values(spark, values, "double") == [
        0,
        0,
        0,
        10**7,
        Decimal("2.68"),
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0159]{0,18}\.?[0459]{0,6}(e-?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=40,
    )
)
def test_generated_amounts_match_decimal_arithmetic(spark, typed):
    assert clean_amount_values(spark, typed) == list(map(exact_amount, typed))
