"""The requests, replies and messages in these tests are synthetic."""

import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flintwork.operators.conversion import messages
from flintwork.operators.conversion.catalog import build_catalog
from flintwork.operators.conversion.replies import with_clean_code, with_syntax_check
from flintwork.operators.conversion.selection import parse_selections
from flintwork.operators.conversion.workflow import ConversionTemplates
from flintwork.plans import conversion
from tests import awkward_tables
from tests.awkward_tables import FENCE, marker
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    many,
    get_physical_plan,
    text_strategy,
)

FILES_SCHEMA = "library_id bigint, file_name string, content string"
WORDS = text_strategy(
    [
        "a",
        "B",
        " ",
        "#",
        "<",
        "\N{NO-BREAK SPACE}",
        "\N{LINE SEPARATOR}",
        "\N{GRINNING FACE}",
    ],
    4,
)
SECTIONS = st.lists(
    st.tuples(
        WORDS, st.lists(WORDS, min_size=1, max_size=3), st.lists(WORDS, max_size=3)
    ),
    max_size=3,
)


@given(many(st.tuples(SECTIONS, st.sampled_from(["\n", "\r\n", "\r"])), 10))
def test_sections_round_trip_through_catalog(spark, files):
    rows, expected = [], []
    for file_index, (sections, line_ending) in enumerate(files):
        lines = ["before the first marker"]
        for name, tags, body in sections:
            lines += [marker(name, ",".join(tags)), *body]
            expected.append(
                (
                    1,
                    len(expected),
                    f"{file_index}.py",
                    name,
                    [*map(str.strip, tags)],
                    "\n".join(body).strip(),
                )
            )
        rows.append((1, f"{file_index}.py", line_ending.join(lines)))
    assert_rows_equal(
        build_catalog(make_dataframe(spark, rows[::-1], FILES_SCHEMA)), expected
    )


def test_marker_matches_name_and_tags_greedily(spark):
    files_df = make_dataframe(
        spark,
        [(1, "a.py", "x " + marker("A, tags: B", "c --- d") + " rest")],
        FILES_SCHEMA,
    )
    assert_rows_equal(
        build_catalog(files_df).select("name", "tags", "body"),
        [("A, tags: B", ["c --- d"], "rest")],
    )


@given(
    many(
        text_strategy(
            ["# --- snippet: ", ", tags: ", ", tags:", " ---", "---", "x", "\n", "\r"],
            14,
        ),
        200,
    )
)
def test_marker_parsing_matches_greedy_reference_regex(spark, texts):
    expected = []
    for library_id, text in enumerate(texts):
        parts = re.split(r"# --- snippet: ([^\r\n]*), tags: ([^\r\n]*) ---", text)
        bodies = [re.sub("\r\n?", "\n", body.strip()) for body in parts[3::3]]
        expected += [(library_id, *entry) for entry in zip(parts[1::3], bodies)]
    catalog_df = build_catalog(
        make_dataframe(
            spark,
            [(library_id, "a.py", text) for library_id, text in enumerate(texts)],
            FILES_SCHEMA,
        )
    )
    assert_rows_equal(catalog_df.select("library_id", "name", "body"), expected)


def parsed(spark, content):
    reply_df = make_dataframe(
        spark,
        [(1, "selection", 0, content)],
        "request_id bigint, stage string, seq bigint, content string",
    )
    return parse_selections(reply_df).select("parsed", "names").first()


@pytest.mark.parametrize(
    "start, piece, end, entries",
    [
        ("# --- snippet: ", ", tags: ", "", 0),
        ("", "# --- snippet: ", "", 0),
        (marker("a", "b"), ", tags: ", "", 1),
        ("# --- snippet: a, tags: b", " ", "c ---", 1),
    ],
)
def test_long_partial_markers_parse_in_linear_time(spark, start, piece, end, entries):
    files_df = make_dataframe(
        spark,
        [(1, "a.py", start + piece * (2_000_000 // len(piece)) + end)],
        FILES_SCHEMA,
    )
    start_time = time.monotonic()
    assert len(build_catalog(files_df).collect()) == entries
    assert time.monotonic() - start_time < 20


def test_unclosed_code_fences_parse_in_linear_time(spark):
    start_time = time.monotonic()
    assert parsed(spark, f"{FENCE}json\nx" * 250_000) == (False, [])
    assert time.monotonic() - start_time < 20


@pytest.mark.parametrize(
    "other, valid",
    [
        ("1" * 1100, True),
        ("0" * 1100, False),
        ("[" * 998 + "]" * 998, True),
        ("[" * 999 + "]" * 999, False),
    ],
    ids=["long number", "leading zeros", "deepest nesting", "too deep"],
)
def test_extreme_json_values(spark, other, valid):
    name = "7" * 30
    assert parsed(spark, f'{{"other": {other}, "selected_snippets": ["{name}"]}}') == (
        valid,
        [name] * valid,
    )


def test_custom_marker_pattern_and_file_suffix(spark):
    files_df = make_dataframe(
        spark,
        [(1, "a.sql", "-- @top [x]\nSELECT 1"), (1, "b.py", "-- @no [x]")],
        FILES_SCHEMA,
    )
    assert_rows_equal(
        build_catalog(files_df, ".sql", r"()-- @(\w+) \[(.*)\]"),
        [(1, 0, "a.sql", "top", ["x"], "SELECT 1")],
    )


def test_catalog_listing_skips_body_extraction(spark, sample_dir):
    assert "between" not in get_physical_plan(
        conversion.catalog_listing(spark, sample_dir)
    )
    assert "between" in get_physical_plan(
        conversion.generation_prompts(spark, sample_dir)
    )


def test_selection_parsing_edge_cases(spark, awkward_dir):
    rows = (
        conversion.selection_parse(spark, awkward_dir)
        .filter("request_id < 100")
        .orderBy("pos")
        .collect()
    )
    assert {row.request_id for row in rows if row.parsed} == set(range(9))
    names = [[row.name for row in rows if row.request_id == i] for i in range(2, 7)]
    assert names == [
        [awkward_tables.SPECIAL_CHARS_NAME, "\b\f\n\r\x01/"],
        ["7", "Join"],
        [None],
        [" Pad "],
        [None],
    ]


def test_code_cleaning(spark):
    cases = {
        "<code> a </code><code>b</code>": "a",
        "hi <code></code>": "",
        "<code><code>a\nb</code></code>": "<code>a\nb",
        "</code> <code>a ": "</code> <code>a",
        f"{FENCE}python\nx\n{FENCE}": "x",
        f"<code>'''\n python x{FENCE}\n</code>": "x",
        f"{FENCE}\nx\n{FENCE}": f"{FENCE}\nx",
        f"{FENCE}Python\nx": f"{FENCE}Python\nx",
        "s = '''a'''": "s = '''a",
        "<code>" * 100_000: "<code>" * 100_000,
    }
    cleaned_df = with_clean_code(
        make_dataframe(spark, [(text,) for text in cases], "raw string"), "raw"
    )
    assert dict(cleaned_df.select("raw", "code").collect()) == cases


def test_syntax_check_parses_without_executing(spark):
    cases = [
        ("raise SystemExit", True, None),
        ("", True, None),
        ("x = 1\nif x\n", False, 2),
        ("a\0", False, None),
    ]
    cases.append(("x = " + "-" * 100_000 + "1", False, None))
    checked_df = with_syntax_check(
        make_dataframe(spark, [case[:1] for case in cases], "code string")
    )
    assert_rows_equal(checked_df.filter("valid = (error IS NULL)").drop("error"), cases)


def test_syntax_check_covers_every_reply(spark, awkward_dir):
    rows = (
        conversion.reply_syntax_check(spark, awkward_dir)
        .filter("request_id < 100")
        .collect()
    )
    assert {row.request_id: row.valid for row in rows} == {
        i: i not in (3, 5, 7, 10) for i in range(12)
    }


def test_workflow_uses_custom_templates(spark, awkward_dir):
    templates = ConversionTemplates(
        "pick", "use {context}", "[{name}]", "one", "bad", "got {names}", "none", "two"
    )
    log_rows = (
        conversion.workflow_messages(spark, awkward_dir, templates)
        .orderBy("seq")
        .collect()
    )
    assert [row.content for row in log_rows if row.request_id == 1] == [
        "log:one",
        "prompt:selection:pick",
        'selection:["Join"]',
        "log:got Join",
        "log:two",
        "prompt:generation:use [Join]\n[Join]",
        "code:prose <code> a </code><code>b</code>",
    ]
    assert [row.content for row in log_rows if row.request_id == 100][2:5] == [
        "log:bad",
        "selection:[]",
        "log:none",
    ]


def test_code_round_trips_through_message_log(spark, data_dir):
    log_df = conversion.workflow_messages(spark, data_dir).withColumnRenamed(
        "request_id", "run_id"
    )
    expected = (
        conversion.conversion_results(spark, data_dir)
        .select("request_id", "code")
        .collect()
    )
    assert_rows_equal(
        messages.assemble_final_code(log_df).select("run_id", "code"), expected
    )
