"""Text cleaning expressions that run inside the JVM (no Python per row).

Spark's ``trim`` removes only spaces, so answers padded with tabs, newlines or no-break
spaces keep them.  ``strip_ws`` removes every Unicode white-space character from both
ends with one regular expression, written so that Java and RE2 read it the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlens.schema import NULL_TOKENS

# Unicode white space: tab, line feed, vertical tab, form feed, carriage return, next
# line (U+0085) and every space or line/paragraph separator (category Z).
WHITESPACE = "[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]"
STRIP_PATTERN = f"^{WHITESPACE}+|{WHITESPACE}+$"

# A number in uploaded text: optional sign, digits with optional comma thousands groups,
# optional fraction and optional exponent.
NUMBER_PATTERN = "^[+-]?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)([.][0-9]+)?([eE][+-]?[0-9]+)?$"

# A CSV field that starts with a quote: its content, then what follows the closing quote.
# Possessive repeats read each character once, however many quotes the line holds.
CSV_QUOTED = '"([^"]*+(?:""[^"]*+)*+)"?+([^,]*+)'


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def normalise_code(c: Column | str) -> Column:
    """Strip white space and lower-case: ``' Retail '`` becomes ``retail``."""
    return F.lower(strip_ws(c))


def normalise_payment(c: Column | str) -> Column:
    """Strip, lower-case, and turn hyphens and inner white space into underscores."""
    return F.regexp_replace(normalise_code(c), f"-|{WHITESPACE}", "_")


def null_if_token(c: Column | str) -> Column:
    """Null for the text an upload uses to mean missing (after stripping)."""
    col = _col(c)
    return F.when(col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def is_number_text(c: Column | str) -> Column:
    """True when the text is a number by ``NUMBER_PATTERN``; null for null."""
    return _col(c).rlike(NUMBER_PATTERN)


def number_from_text(c: Column | str) -> Column:
    """The double value of number text (thousands commas removed); null otherwise."""
    col = _col(c)
    return F.when(is_number_text(col), F.regexp_replace(col, ",", "").try_cast("double"))


def csv_fields(line: Column) -> Column:
    """The raw fields of a CSV line.  Quotes count only at the start of a field, so a stray
    one, as in ``shop 5" pipe``, is plain text; an unclosed field reaches the line's end."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({CSV_QUOTED}|[^,]*+)"), 1)


def csv_value(c: Column | str) -> Column:
    """The text that a raw CSV field stands for: without its quotes, doubled quotes undone."""
    raw = _col(c)
    inner = F.regexp_replace(F.regexp_extract(raw, f"^{CSV_QUOTED}", 1), '""', '"')
    return F.when(raw.startswith('"'), F.concat(inner, F.regexp_extract(raw, f"^{CSV_QUOTED}", 2))).otherwise(raw)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
