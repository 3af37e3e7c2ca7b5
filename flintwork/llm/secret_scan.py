"""Detect and mask credentials using only built-in Spark functions, without a shuffle.

Base patterns match known secret formats. Other secrets are detected by entropy: a window slides over each long run
of one character class, and the run is reported if any window's Shannon entropy reaches that class's threshold.
Unlike the entropy of the whole run, windowed entropy is not diluted by a low-entropy prefix or by padding. An
allow-list suppresses strings that look random but are not secret.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from flintwork.functions.evaluation import with_pushdown_barrier
from flintwork.llm import spans
from flintwork.llm.columns import let, positions, sanitize_text, with_updated_text
from flintwork.sizing import repartition_if_small


@dataclass(frozen=True)
class BasePattern:
    """A known secret format, reported if the secret (the trailing capture ``group``) is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII ``alphabet`` whose runs are reported if any ``window`` reaches ``min_bits`` of entropy per character."""

    name: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        char_regex = (
            "[" + "".join(c if c.isalnum() else f"\\{c}" for c in self.alphabet) + "]"
        )
        return f"(?<!{char_regex}){char_regex}{{{self.window},}}+"


BASE_PATTERNS = (
    BasePattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    BasePattern("access", "AKIA[A-Z0-9]+", 0, 20),
    # Enforce the minimum length in the regex; otherwise every a-f in a word would be located before being filtered out.
    BasePattern("hex", "[0-9a-f]{24,}+", 0, 24),
)
BASE_KINDS = tuple(base.kind for base in BASE_PATTERNS)
ENTROPY_KIND = "entropy"

CHARACTER_CLASSES = (
    CharacterClass("hexadecimal", string.hexdigits, 20, 3.0),
    CharacterClass("base32", string.ascii_uppercase + "234567", 16, 3.4),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 20, 3.6),
)

# Known false positives: strings that may have high entropy but are not secrets.
ALLOW_LIST = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity digests
    r"(?i)example|sample|dummy|placeholder|changeme|x{8}",  # documentation placeholders
    r"(?i)abcdefgh|01234567|12345678|qwertyui",  # sequential characters and keyboard rows
    r"^[0-9+/_-]*+$",  # numbers
    # words, identifiers and paths
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z])|[+/_-][A-Za-z]?[0-9]*+(?![A-Za-z])|[+/_-])++[0-9]{0,4}$",
)


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from ``find_secrets`` for each row. Null or empty text yields no spans."""
    findings = find_secrets(sanitize_text(), char_classes, allow_list)
    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", with_pushdown_barrier(spans=findings)
    )


def mask_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``docs`` with each secret in ``text`` replaced by ``mask``. In assignments, only the value is masked.

    Updates ``n_chars``, if present, when the text changes. Rows without findings are left unchanged.
    """
    findings = find_secrets(sanitize_text(), char_classes, allow_list)
    secret_spans = transform(
        findings, lambda span: span.withField("start", span.secret_start)
    )
    return with_updated_text(
        repartition_if_small(docs),
        spans.redact(col("text"), secret_spans, lambda _: lit(mask)),
    )


def find_secrets(
    text: Column,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return sorted findings with the fields ``kind``, ``start``, ``end``, ``secret_start``, ``base`` and ``bits``.

    Base pattern findings are always reported. A high-entropy run is reported, with its maximum window entropy in
    ``bits``, unless it contains a match for a regex in ``allow_list`` or another finding already covers it.
    """

    def find_candidates(bound_text: Column) -> Column:
        base_findings = [
            _find_pattern_matches(bound_text, pattern) for pattern in BASE_PATTERNS
        ]
        return concat(
            *base_findings,
            *[
                _find_high_entropy_runs(bound_text, char_class, allow_list)
                for char_class in char_classes
            ],
        )

    return spans.sort_spans(
        spans.drop_nested_spans(let(text, find_candidates), "secret_start"),
        (*BASE_KINDS, ENTROPY_KIND),
    )


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy, in bits per character. ``run`` must be at least one window long.

    For character counts c in a window of size w, the entropy is log w - sum(c log c) / w. Each step changes only
    the counts of the incoming and outgoing characters, so only two terms of the sum need updating.
    """
    window_size = char_class.window
    terms = [count * math.log2(max(count, 1)) for count in range(window_size + 1)]
    # deltas[c] is the increase in the sum when a count goes from c to c + 1.
    deltas = lit([next_term - term for term, next_term in zip(terms, terms[1:])])

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(codes: Column, acc: Column, i: Column) -> Column:
        incoming = codes[i]
        outgoing = coalesce(get(codes, i - window_size), lit(-1))

        def update_state(step: Column) -> Column:
            counts = transform(
                acc.counts,
                lambda n, code: when(code == step.entering, n + 1)
                .when(code == step.leaving, n - 1)
                .otherwise(n),
            )
            return build_state(
                counts,
                step.total,
                when(i >= window_size - 1, least(acc.least, step.total)),
            )

        outgoing_delta = when(
            outgoing >= 0, deltas[acc.counts[outgoing] - 1]
        ).otherwise(0.0)
        total = acc.total + deltas[acc.counts[incoming]] - outgoing_delta
        step = struct(
            incoming.alias("entering"), outgoing.alias("leaving"), total.alias("total")
        )
        return when(incoming == outgoing, acc).otherwise(let(step, update_state))

    def min_window_sum(codes: Column) -> Column:
        initial_state = build_state(
            array_repeat(lit(0), len(char_class.alphabet)),
            lit(0.0),
            lit(None).cast("double"),
        )
        return aggregate(
            positions(size(codes)),
            initial_state,
            lambda acc, i: slide_window(codes, acc, i),
        ).least

    codes = transform(
        split(run, ""),
        lambda character: position(character, lit(char_class.alphabet)) - 1,
    )
    return math.log2(window_size) - let(codes, min_window_sum) / window_size


def _find_pattern_matches(text: Column, base_pattern: BasePattern) -> Column:
    def to_finding(match: Column) -> Column:
        secret_start = match.end - length(
            regexp_extract(match.value, base_pattern.pattern, base_pattern.group)
        )
        return _build_finding(
            base_pattern.kind, match, secret_start, lit(None).cast("double")
        )

    findings = transform(spans.find_matches(text, base_pattern.pattern), to_finding)
    return F.filter(
        findings,
        lambda finding: finding.end - finding.secret_start >= base_pattern.min_length,
    )


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    runs = spans.find_matches(text, char_class.pattern)
    if allow_list:
        runs = F.filter(
            runs,
            lambda run: ~run.value.rlike(
                "|".join(f"(?:{pattern})" for pattern in allow_list)
            ),
        )
    candidates = transform(
        runs,
        lambda run: _build_finding(
            ENTROPY_KIND, run, run.start, max_window_entropy(run.value, char_class)
        ),
    )
    return F.filter(candidates, lambda finding: finding.bits >= char_class.min_bits)


def _build_finding(
    kind: str, match: Column, secret_start: Column, bits: Column
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        match.start.alias("start"),
        match.end.alias("end"),
        secret_start.alias("secret_start"),
        lit(kind != ENTROPY_KIND).alias("base"),
        bits.alias("bits"),
    )
