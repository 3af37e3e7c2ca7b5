"""Splitting, stripping and templating of text."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    instr,
    lit,
    replace,
    split,
    substr,
    when,
)

# Unicode whitespace plus the separators U+001C to U+001F: the characters that Python's str.strip removes.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
OPTIONAL_WHITESPACE = f"[{WHITESPACE}]*+"


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace. Spark's ``trim`` removes only U+0020."""
    return btrim(text, lit(WHITESPACE))


def split_words(line: Column | str) -> Column:
    """Split a line on single spaces, preserving empty tokens, case and punctuation."""
    return split(line, " ")


def split_list(text: Column | str) -> Column:
    """Split ``text`` on commas and strip each item. Empty items are kept."""
    # Match a whitespace run only from its start; otherwise the regex would rescan it from every position.
    separator = f"(?:(?<![{WHITESPACE}]){OPTIONAL_WHITESPACE})?,{OPTIONAL_WHITESPACE}"
    return split(strip(text), separator)


def normalize_newlines(text: Column | str) -> Column:
    """Convert CRLF and lone CR to LF."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def substring_after(text: Column, delimiter: str) -> Column:
    """Return the substring after the first ``delimiter``, or null if it is not found."""
    return when(
        text.contains(delimiter), substr(text, instr(text, delimiter) + len(delimiter))
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def fill_template(template: str, **values: Column | str) -> Column:
    """Replace each ``{name}`` in ``template`` with a column value; ``{{`` and ``}}`` produce literal braces.

    Substituted text is neither escaped nor expanded recursively. Null is treated as an empty string.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is None:
            continue
        if name not in values:
            raise ValueError(
                f"unknown placeholder {{{name}}}; the template may use {sorted(values)}"
            )
        parts.append(null_to_empty(values[name]))
    return concat(*parts)
