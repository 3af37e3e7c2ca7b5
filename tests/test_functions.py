import json
import math
import sys
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, struct, unix_micros

from flintwork.functions import strict_json
from flintwork.functions.clock import timestamp_to_ntz, ntz_to_timestamp
from flintwork.functions.numbers import is_finite, parse_integer
from flintwork.functions.text import (
    WHITESPACE,
    fill_template,
    split_list,
    split_words,
    strip,
)
from flintwork.functions.vectors import build_sparse_struct, to_vector
from tests.support import evaluate_column_function, many, text_strategy

SPACED_TEXT = st.text(
    WHITESPACE + "  ,,,ab\N{ZERO WIDTH SPACE}\N{GRINNING FACE}\0", max_size=12
)
JSON_PIECES = [
    *'[]{},:"\\ \n\t\x0b',
    '"a"',
    '"end"',
    '"\\u00e9"',
    "1",
    "01",
    "-",
    "1e",
    "NaN",
    "null",
    "true",
    "'a'",
]
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["k", "K", "sk"]), children),
    max_leaves=5,
)


def is_strict_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_whitespace_matches_python_isspace():
    assert set(WHITESPACE) == {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    }


@given(many(SPACED_TEXT))
def test_strip_and_split_match_python(spark, texts):
    actual = evaluate_column_function(
        spark,
        lambda text: struct(strip(text), split_words(text), split_list(text)),
        texts,
    )
    assert actual == [
        (t.strip(), t.split(" "), list(map(str.strip, t.split(",")))) for t in texts
    ]


def test_template_inserts_text_verbatim(spark):
    rendered = evaluate_column_function(
        spark,
        lambda text: fill_template("{{{a}}}-{b}", a=text, b=lit("$1")),
        ["{b} \\", None],
    )
    assert rendered == ["{{b} \\}-$1", "{}-$1"]


def test_template_rejects_unknown_placeholder(spark):
    with pytest.raises(ValueError, match="typo"):
        fill_template("{typo}", request="request")


def test_integer_parsing_is_strict(spark):
    valid_cases = {" 34": 34, "+34": 34, "-0034 ": -34, str(-(2**63)): -(2**63)}
    invalid_inputs = [
        "34.0",
        "34e0",
        "n/a",
        "",
        "\t34",
        "34\n",
        "34L",
        str(2**63),
        None,
    ]
    assert evaluate_column_function(
        spark, parse_integer, [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * 9]


def test_finite_numbers(spark):
    numbers = [0.0, -sys.float_info.max, math.nan, math.inf, -math.inf, None]
    assert evaluate_column_function(spark, is_finite, numbers, "double") == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


@given(many(st.datetimes(datetime(1700, 1, 1), datetime(2300, 1, 1)), 20))
def test_ntz_conversion_ignores_session_time_zone(spark, timestamps):
    timestamps = [*timestamps, datetime(2025, 9, 28, 3, 0, 0, 1)]

    def check_round_trip(ts):
        return struct(
            unix_micros(ntz_to_timestamp(ts)),
            timestamp_to_ntz(ntz_to_timestamp(ts)) == ts,
        )

    epoch_micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert evaluate_column_function(
        spark, check_round_trip, timestamps, "timestamp_ntz"
    ) == [(n, True) for n in epoch_micros]


@given(many(text_strategy(JSON_PIECES, 7), 200))
def test_json_validation_matches_strict_reference_parser(spark, texts):
    accepted = evaluate_column_function(
        spark, lambda text: strict_json.parse(text).isNotNull(), texts
    )
    assert dict(zip(texts, accepted)) == {text: is_strict_json(text) for text in texts}


@given(many(st.tuples(JSON_VALUES, st.integers(0, 30), st.sampled_from(JSON_PIECES))))
def test_json_validation_with_one_inserted_token(spark, cases):
    texts = [
        json.dumps(value)[:position] + token + json.dumps(value)[position:]
        for value, position, token in cases
    ]
    accepted = evaluate_column_function(
        spark, lambda text: strict_json.parse(text).isNotNull(), texts
    )
    assert dict(zip(texts, accepted)) == {text: is_strict_json(text) for text in texts}


@given(many(JSON_VALUES | st.lists(JSON_VALUES, max_size=4), 40))
def test_extracts_only_string_elements_from_json_array(spark, values):
    def extract_strings(text):
        return strict_json.extract_string_elements(
            strict_json.member(strict_json.parse(text), "k")
        )

    expected = [
        [item for item in v if isinstance(item, str)] if isinstance(v, list) else []
        for v in values
    ]
    assert (
        evaluate_column_function(
            spark,
            extract_strings,
            [json.dumps({"k": value, "K": ["no"]}) for value in values],
        )
        == expected
    )


@given(
    many(
        st.lists(
            st.text(max_size=5)
            | text_strategy(["\\", "u00E9", '"', "[", "]", "\x7f", ","]),
            max_size=3,
        )
    )
)
def test_to_ascii_array_matches_json_dumps(spark, arrays):
    assert evaluate_column_function(
        spark, strict_json.to_ascii_array, arrays, "array<string>"
    ) == list(map(json.dumps, arrays))


@given(many(st.floats(allow_nan=False, allow_infinity=False)))
def test_sparse_vectors_preserve_full_precision(spark, values):
    vectors = evaluate_column_function(
        spark,
        lambda x: to_vector(build_sparse_struct(5, lit([3]), array(x))),
        values,
        "double",
    )
    assert [list(vector.toArray()) for vector in vectors] == [
        [0, 0, 0, value, 0] for value in values
    ]
