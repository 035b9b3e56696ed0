"""Test that decoding fast paths preserve values. All inputs, valid or invalid, are synthetic."""

import pytest

from tests.support import collect_rows
from tillstock.functions.charsets import decode_as, is_ascii, is_valid_in
from tillstock.runtime.literals import create_literal_df

VALUES = [
    b"",
    "ÇÃO".encode(),
    *[template % byte for byte in range(256) for template in (b"%c", b"\xc7a%c")],
]


def test_fast_path_applies_only_to_ascii(spark):
    df = create_literal_df(spark, [(value,) for value in VALUES], "v binary")
    assert collect_rows(df.select(is_ascii("v"))) == [
        (value.isascii(),) for value in VALUES
    ]


@pytest.mark.parametrize(
    ("charset", "codec"),
    [("WIN1252", "cp1252"), ("ISO8859_1", "latin-1"), ("DOS850", "cp850")],
)
def test_validation_and_decoding_match_python_for_every_byte(spark, charset, codec):
    df = create_literal_df(spark, [(value,) for value in [None, *VALUES]], "v binary")
    null_row, *rows = collect_rows(
        df.select(is_valid_in("v", charset), decode_as("v", charset))
    )
    assert null_row == (True, None)
    for value, (is_valid, text) in zip(VALUES, rows, strict=True):
        expected = value.decode(codec, "ignore")
        assert is_valid == (len(expected) == len(value))
        assert text == expected or not is_valid
