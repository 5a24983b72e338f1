"""Column expressions for the text found in track exports and payloads.

Everything here is a native Spark expression, so it stays inside
whole-stage code generation and runs on executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackscope.config import MISSING_TOKENS

# White space as Python's str.strip understands it: ASCII space and controls,
# the Unicode separators, and the information separators 0x1C-0x1F and NEL.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_STRIP_RE = rf"^{_WS}+|{_WS}+$"

# A plain decimal number with optional sign, fraction and exponent, and white space around it.
_NUMBER_RE = rf"^{_WS}*+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS}*+$"

# One quoted string of a Python list literal, single or double quoted,
# with backslash escapes and no raw line break. Repetitions are possessive:
# the matcher then walks through long texts in a loop, where it would
# otherwise nest a call for each character or item and overflow the stack.
_QUOTED = r"""'[^'\\\n]*+(?:\\.[^'\\\n]*+)*+'|"[^"\\\n]*+(?:\\.[^"\\\n]*+)*+\""""
_LIST_RE = (
    r"(?s)^\[\s*+(?:(?:" + _QUOTED + r")\s*+(?:,\s*+(?:" + _QUOTED + r")\s*+)*+,?+\s*+)?+\]$"
)
# A list of one single-quoted name without escapes, as most lists of artists are.
_ONE_NAME_RE = r"^\['[^'\\\n]*+'\]\z"
_EDGE_BRACKETS_RE = r"""^[\[\]'"]+|[\[\]'"]+$"""


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode aware, unlike trim)."""
    return F.regexp_replace(col_of(c), _STRIP_RE, "")


def null_if_missing(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """Null for a value exactly equal to a missing token; other values unchanged."""
    c = col_of(c)
    return F.when(~c.isin(*tokens), c)


def parse_number(c: str | Column) -> Column:
    """Stripped text read as a double; tokens, junk and NaN give null.

    Text of nothing but the signs that a number is made of is read as it is,
    several times faster than by the pattern that any other text must match.
    """
    c = col_of(c)
    plain = c.rlike(r"^[0-9.+eE-]++\z")
    return F.when(plain, c).otherwise(F.regexp_extract(c, _NUMBER_RE, 1)).try_cast("double")


def parse_numbers(columns: Sequence[str]) -> Column:
    """An array of the columns' texts as ``parse_number`` reads them.

    Most rows hold plain numbers only, which one look at all texts of the row
    tells. The others are read text by text.
    """
    plain = F.concat_ws(",", *columns).rlike(r"^[0-9.+eE,-]*+\z")
    read = F.array(*[F.col(c).try_cast("double") for c in columns]).cast("array<double>")
    return F.when(plain, read).otherwise(F.transform(F.array(*columns).cast("array<string>"), parse_number))


def parse_integral_year(c: str | Column) -> Column:
    """Year text read as a number: whole numbers that fit an int, anything else null."""
    c = col_of(c)
    digits = F.when(F.translate(c, "0123456789", "") == "", c.try_cast("int"))
    v = F.regexp_extract(c, _NUMBER_RE, 1).try_cast("double")
    return F.coalesce(digits, F.when(v == F.rint(v), v.try_cast("int")))


def normalize_list_string(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """Render a Python list literal of strings as comma-separated names.

    A valid list of quoted strings becomes its items joined by ', ' (an empty
    list gives empty text). Any other value loses its leading and trailing
    brackets and quotes; nothing left, null or a missing token give Unknown.
    """
    raw = col_of(c)
    s = strip_ws(raw)
    items = parse_list_literal(raw)
    fallback = F.regexp_replace(s, _EDGE_BRACKETS_RE, "")
    return (
        F.when(raw.rlike(_ONE_NAME_RE) & ~raw.isin(*tokens), F.substring(raw, F.lit(3), F.length(raw) - 4))
        .when(raw.isNull() | raw.isin(*tokens), F.lit("Unknown"))
        .when(items.isNotNull(), F.array_join(items, ", "))
        .when(fallback == "", F.lit("Unknown"))
        .otherwise(fallback)
    )


def _unescape(item: Column) -> Column:
    """Text between the quotes of a list literal, its backslash escapes decoded.

    The escapes are those of JSON but for quotes and two-digit codes, which
    are rewritten first. With any other escape only quotes and backslashes
    are decoded.
    """
    json = item
    for pattern, replacement in ((r"\\'", "'"), ('"', r'\\"'), (r"\\x([0-9a-fA-F]{2})", r"\\u00$2")):
        json = F.regexp_replace(json, r"(?<!\\)((?:\\\\)*+)" + pattern, "$1" + replacement)
    decoded = F.from_json(F.concat(F.lit('["'), json, F.lit('"]')), "array<string>", {"allowUnquotedControlChars": "true"})[0]
    plain = F.regexp_replace(item, r"""\\(['"\\])""", "$1")
    return F.when(item.contains("\\"), F.coalesce(decoded, plain)).otherwise(item)


def parse_list_literal(c: str | Column) -> Column:
    """Items of a list literal of quoted strings; null when the text is not one."""
    s = strip_ws(c)
    quoted = F.regexp_extract_all(s, F.lit(_QUOTED), 0)
    items = F.transform(quoted, lambda q: _unescape(F.substring(q, F.lit(2), F.length(q) - 2)))
    return F.when(s.rlike(_LIST_RE), items)


def to_list_literal(arr: str | Column) -> Column:
    """Render a string array as list literal text, e.g. ['A', "B's"].

    Each item is single quoted, or double quoted when it holds an apostrophe
    and no double quote. Null items render as empty text; a null or empty
    array gives [].
    """
    arr = col_of(arr)

    def quote(x: Column) -> Column:
        x = F.coalesce(x, F.lit(""))
        dq = x.contains("'") & ~x.contains('"')
        return F.when(dq, F.concat(F.lit('"'), x, F.lit('"'))).otherwise(
            F.concat(F.lit("'"), x, F.lit("'"))
        )

    body = F.array_join(F.transform(F.coalesce(arr, F.array()), quote), ", ")
    return F.concat(F.lit("["), body, F.lit("]"))


def join_names(artists: str | Column, field: str = "name") -> Column:
    """Join the name of each struct with ', '; empty, null or any null name gives Unknown."""
    arr = col_of(artists)
    return (
        F.when(arr.isNull() | (F.size(arr) == 0), F.lit("Unknown"))
        .when(F.exists(arr, lambda a: a[field].isNull()), F.lit("Unknown"))
        .otherwise(F.array_join(F.transform(arr, lambda a: a[field]), ", "))
    )


def id_from_href(href: str | Column, marker: str = "/track/") -> Column:
    """Text after the first marker and before the next '?', stripped; null without the marker."""
    h = col_of(href)
    pos = F.instr(h, marker)
    after = F.when(pos > 0, F.substr(h, pos + F.lit(len(marker)), F.length(h)))
    ident = strip_ws(F.substring_index(after, "?", 1))
    return F.when(ident != "", ident)
