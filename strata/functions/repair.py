"""Column expressions that repair dirty text into typed values.

Every parser uses ``try_cast`` / ``try_to_*`` so that text which does not
parse becomes NULL under ANSI mode and non-ANSI mode alike; a malformed value
never fails a job.  All functions return native Catalyst expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_alphanumeric(c: ColumnOrName) -> Column:
    """Remove every character other than ASCII letters and digits; case kept."""
    return F.regexp_replace(_col(c), r"[^A-Za-z0-9]", "")


def recode(c: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Case-sensitive whole-value replacement; unmapped values pass through."""
    c = _col(c)
    out = None
    for source, target in mapping.items():
        out = (F.when(c == source, F.lit(target)) if out is None
               else out.when(c == source, F.lit(target)))
    return c if out is None else out.otherwise(c)


def parse_with_unit(c: ColumnOrName, unit: str = "g", to: str = "int") -> Column:
    """Drop every occurrence of ``unit`` (case-sensitive), then cast.

    ``250g`` gives 250; ``250G``, ``2.5g`` and ``1,250g`` give NULL.
    """
    return F.replace(_col(c), F.lit(unit), F.lit("")).try_cast(to)


def parse_decimal_comma(c: ColumnOrName, to: str = "float") -> Column:
    """Read a decimal comma: every comma becomes a dot, then cast.

    ``12,5`` gives 12.5; ``1,200,5`` and ``12 cm`` give NULL.
    """
    return F.replace(_col(c), F.lit(","), F.lit(".")).try_cast(to)


def strip_chars(c: ColumnOrName, chars: str, to: str = "double") -> Column:
    """Delete every occurrence of each character in ``chars``, then cast."""
    return F.translate(_col(c), chars, "").try_cast(to)


def parse_price(c: ColumnOrName, symbols: str = "$") -> Column:
    """Unit price text to double after removing currency symbols (``$19.50``)."""
    return strip_chars(c, symbols, "double")


def parse_percent(c: ColumnOrName) -> Column:
    """Percent text to double percent points: ``21%`` and ``21`` both give 21.0."""
    return strip_chars(c, "%", "double")


def parse_amount(c: ColumnOrName) -> Column:
    """Keep only digits, dots and minus signs, then cast to double.

    ``USD 1,234.50`` gives 1234.5, ``tax 3.25`` gives 3.25, ``Rs. 5`` gives 0.5
    and ``n/a`` gives NULL.
    """
    return F.regexp_replace(_col(c), r"[^0-9.\-]", "").try_cast("double")


def parse_number_word(c: ColumnOrName, words: Mapping[str, int]) -> Column:
    """Exact number words (``Two``) become their value; other text is cast to int."""
    c = _col(c)
    out = None
    for word, value in words.items():
        out = (F.when(c == word, F.lit(value)) if out is None
               else out.when(c == word, F.lit(value)))
    cast = c.try_cast("int")
    return cast if out is None else out.otherwise(cast)


def parse_date(c: ColumnOrName, fmt: str) -> Column:
    """Text to date in one layout; other layouts give NULL."""
    return F.try_to_date(_col(c), fmt)


def parse_timestamp(c: ColumnOrName, formats: Sequence[str]) -> Column:
    """Text to timestamp using the first layout that parses."""
    c = _col(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])


def fix_sign(c: ColumnOrName, default: object | None = None) -> Column:
    """Absolute value; NULL becomes ``default`` when one is given."""
    c = _col(c)
    if default is None:
        return F.abs(c)
    return F.when(c.isNotNull(), F.abs(c)).otherwise(F.lit(default))


def presence_flag(c: ColumnOrName) -> Column:
    """1 when the value is present (empty text counts), else 0."""
    return F.when(_col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0))
