"""Text expressions: space tokenising and tolerant UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def space_tokens(line: Column) -> Column:
    """Split a line on single spaces the way a JVM ``String.split(" ")`` does.

    Trailing empty pieces are dropped, so a spaces-only line gives no tokens,
    an empty line gives one empty token, and leading or doubled spaces give
    empty tokens.  Only U+0020 separates: tabs stay inside tokens, and case,
    punctuation and Unicode form are kept.
    """
    trimmed = F.rtrim(line)  # rtrim removes U+0020 only
    return (
        F.when((F.length(line) > 0) & (F.length(trimmed) == 0),
               F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def decode_utf8(data: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD, never failing."""
    return F.make_valid_utf8(data.cast("string"))


def composite_key(*parts: Column, sep: str = "_") -> Column:
    """Join key parts with ``sep`` (``mobile_station``, ``user_<ms>``) for sinks.

    Grouping and joining use the real columns; composite keys are for stores
    that only take one key.  Null parts become empty text so fields never shift.
    """
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def prefix_key(text: Column, length: int, suffix: Column, sep: str = "_") -> Column:
    """A key from the first ``length`` characters of ``text`` and a suffix field."""
    return composite_key(F.substring(text, 1, length), suffix, sep=sep)
