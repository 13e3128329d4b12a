"""Column expressions of the curation jobs.

Each function maps Columns to a Column built only from Spark's own functions, so the
expressions stay inside whole-stage code generation and run on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from padron import defaults

ColumnOrName = Column | str

# Unicode white space at either end of a text (Java regex with Unicode character classes).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# An optionally signed decimal number, with white space around it.
_NUMBER = r"(?U)^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# Digits alone, as in nearly every cell; few enough for a bigint.
_DIGITS = r"^[0-9]{1,18}\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def membership_flag(c: ColumnOrName, values: Iterable[str]) -> Column:
    """True exactly when the value equals one of ``values``; null or unlisted gives false.

    Written as a conjunction of a null test and an ``IN`` list (never null, since the list
    holds no null), so a filter on the flag reaches the Parquet scan as pushed filters.
    """
    c = _col(c)
    return c.isNotNull() & c.isin([v for v in values if v is not None])


def recode_values(c: ColumnOrName, mapping: Mapping) -> Column:
    """Replaces whole values found in ``mapping`` and passes all others through."""
    c = _col(c)
    if not mapping:
        return c
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None
                else expr.when(c == F.lit(old), F.lit(new)))
    return expr.otherwise(c)


def band_values(c: ColumnOrName, edges: Sequence[int] = defaults.AGE_BAND_EDGES,
                labels: Sequence[str] = defaults.AGE_BAND_LABELS) -> Column:
    """First band whose upper bound exceeds the value; the last label takes the rest.

    A null value matches no band and stays null.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    c = _col(c)
    expr = F.when(c < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.when(c.isNotNull(), F.lit(labels[-1]))


def label_flag(c: ColumnOrName, if_true: str, if_false: str) -> Column:
    """Turns a boolean into one of two labels; null takes the false label."""
    return F.when(_col(c), F.lit(if_true)).otherwise(F.lit(if_false))


def contains_text(c: ColumnOrName, text: str) -> Column:
    """Case-sensitive substring test; a null cell gives false."""
    return F.coalesce(_col(c).contains(F.lit(text)), F.lit(False))


def whitespace_tokens(c: ColumnOrName) -> Column:
    """Tokens of a text split on runs of Unicode white space, ends ignored."""
    return F.regexp_extract_all(_col(c), F.lit(r"(?U)\S+"), 0)


def token_as_int(c: ColumnOrName, index: int) -> Column:
    """The token at ``index`` (0-based) of the white-space split, as an integer."""
    return F.get(whitespace_tokens(c), index).cast("int")


def strip_space(c: ColumnOrName) -> Column:
    """Strips Unicode white space from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_text(c: ColumnOrName) -> Column:
    """Strips Unicode white space from both ends and lower-cases the text."""
    return F.lower(strip_space(c))


def _whole_number(c: Column, what: str) -> Column:
    """The number in a cell; a blank cell, a fraction and any other text fail the job."""
    number = F.when(c.rlike(_NUMBER), F.trim(c).cast("decimal(38,6)"))
    bad = F.concat(F.lit(f"malformed {what} cell: '"), F.coalesce(c, F.lit("")), F.lit("'"))
    return (F.when(c.rlike(_DIGITS), c.cast("bigint"))
            .when(number == F.floor(number), number.cast("bigint"))
            .otherwise(F.raise_error(bad).cast("bigint")))


def parse_count(c: ColumnOrName, zero_token: str = defaults.ZERO_TOKEN,
                what: str = "count") -> Column:
    """Reads a count cell: ``zero_token`` is 0, ``12`` and ``12.0`` are 12.

    A blank cell, a fraction and any other text fail the job, naming the bad value.
    """
    c = _col(c)
    return F.when(c == F.lit(zero_token), F.lit(0).cast("bigint")).otherwise(_whole_number(c, what))


def parse_int(c: ColumnOrName, what: str = "age") -> Column:
    """Reads an integer cell such as an age; ``12.0`` is 12. A blank cell, a fraction and any
    other text fail the job."""
    return _whole_number(_col(c), what).cast("int")


def composite_key(cols: Sequence[ColumnOrName],
                  widths: Sequence[int] | None = defaults.DEPARTMENT_KEY_WIDTHS) -> Column:
    """Concatenates integer ids as text, each left-padded with zeros to its width.

    ``widths=None`` concatenates the plain digits (so 6 and 270 collide with 62 and 70).
    A null part gives a null key, and a part longer than its width fails the job.
    """
    parts = []
    for i, c in enumerate(cols):
        text = _col(c).cast("string")
        if widths is not None:
            w = widths[i]
            text = (F.when(F.length(text) > F.lit(w),
                           F.raise_error(F.concat(F.lit(f"key part wider than {w}: "), text)))
                    .otherwise(F.lpad(text, w, "0")))
        parts.append(text)
    return F.concat(*parts)


def strip_quotes(c: ColumnOrName) -> Column:
    """Removes one enclosing pair of double quotes from a text longer than one character."""
    c = _col(c)
    quoted = (F.length(c) > F.lit(1)) & c.startswith(F.lit('"')) & c.endswith(F.lit('"'))
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - F.lit(2))).otherwise(c)


def is_quoted(c: ColumnOrName) -> Column:
    """True for a text longer than one character that starts and ends with a double quote."""
    c = _col(c)
    return F.coalesce((F.length(c) > F.lit(1)) & c.startswith(F.lit('"'))
                      & c.endswith(F.lit('"')), F.lit(False))


def year_from_path(c: ColumnOrName, prefix: str = "censo") -> Column:
    """The four digits after ``prefix`` in a file path, as an integer; null when absent."""
    digits = F.regexp_extract(_col(c), prefix + r"(\d{4})", 1)
    return F.when(digits != F.lit(""), digits.cast("int"))


def blocks_for_year(year: ColumnOrName, by_year: Mapping[int, int] = defaults.BLOCKS_BY_YEAR,
                    default: int = defaults.DEFAULT_BLOCKS) -> Column:
    """Number of coverage blocks per section of a sheet of the given census year."""
    year = _col(year)
    expr = None
    for y, n in by_year.items():
        expr = (F.when(year == F.lit(y), F.lit(n)) if expr is None
                else expr.when(year == F.lit(y), F.lit(n)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
