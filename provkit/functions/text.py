"""Column expressions for delimited text, with Java's string semantics.

The jobs this library serves were first written against the JVM's ``String`` API, and the
built-in Spark functions differ from it on edge cases without raising any error:

* ``String.split`` drops trailing empty strings; ``F.split`` keeps them.
* ``String.length`` counts UTF-16 code units; ``F.length`` counts code points.
* ``Integer.parseInt`` rejects padding and decimals; a Spark cast accepts padding.

Every function here returns a Column, so the work stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Optional sign and ASCII digits, nothing else (the strict integer layout).
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"
# Hive's lenient integer layout: the integer part of an optional decimal fraction.
HIVE_INT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# Hive's default text encoding of NULL.
HIVE_NULL = "\\N"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(sep: str) -> str:
    """Quote a literal separator for a Java regular expression."""
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def java_split(c: ColumnOrName, sep: str) -> Column:
    """Split like Java's ``String.split(sep)``: no quoting, trailing empty fields dropped.

    An empty string gives one empty field; a string made only of separators gives no
    field; otherwise the trailing run of separators is removed and the rest is split,
    keeping inner and leading empty fields. NULL stays NULL.
    """
    col = _col(c)
    quoted = _quote(sep)
    # Trimming one character reads a long run of separators once, unlike a pattern.
    stripped = F.rtrim(col, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(col, f"(?:{quoted})+\\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def plain_split(c: ColumnOrName, sep: str) -> Column:
    """Split on a literal separator keeping every field, as Hive's text format does."""
    return F.split(_col(c), _quote(sep), -1)


def field_at(fields: ColumnOrName, index: int) -> Column:
    """Field ``index`` (0-based) of an array, NULL when the array is shorter."""
    return F.get(_col(fields), index)


def utf16_length(c: ColumnOrName) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts 2."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def concat_fields(a: ColumnOrName, b: ColumnOrName, sep: str = ":") -> Column:
    """``a + sep + b``, the way two fields are glued into one output line."""
    return F.concat(_col(a), F.lit(sep), _col(b))


def strict_int(c: ColumnOrName) -> Column:
    """Integer parsed by Java's ``Integer.parseInt`` rules, NULL when it would throw.

    Accepts an optional sign and ASCII digits within 32 bits; padding, decimals, empty
    strings and overflow give NULL.
    """
    col = _col(c)
    return F.when(col.rlike(STRICT_INT_PATTERN), col.try_cast("int"))


def is_strict_int(c: ColumnOrName) -> Column:
    """True when :func:`strict_int` would succeed (never NULL)."""
    return F.coalesce(strict_int(c).isNotNull(), F.lit(False))


def hive_string(c: ColumnOrName) -> Column:
    """A string field of Hive's text format: ``\\N`` is NULL, everything else is kept."""
    col = _col(c)
    return F.when(col != HIVE_NULL, col)


def hive_int(c: ColumnOrName) -> Column:
    """An int field of Hive's text format.

    ``\\N``, a missing field, padding, letters, an empty field or a value beyond 32 bits
    give NULL; ``4.7`` and ``4.`` give 4.
    """
    col = _col(c)
    digits = F.regexp_extract(col, HIVE_INT_PATTERN, 1)
    return F.when(col != HIVE_NULL, digits.try_cast("int"))


def is_hive_int_or_null(c: ColumnOrName) -> Column:
    """True when a Hive int field is ``\\N`` or a valid integer (never NULL)."""
    col = _col(c)
    return F.coalesce((col == HIVE_NULL) | hive_int(col).isNotNull(), F.lit(False))


def format_pair(word: ColumnOrName, count: ColumnOrName) -> Column:
    """Render a (word, count) pair as the text ``(word,count)``."""
    return F.format_string("(%s,%d)", _col(word), _col(count))


def glob_to_regex(pattern: str) -> str:
    """Translate a Hadoop-style path glob (``*``, ``?``, ``[...]``, ``{a,b}``) to a regex.

    ``*`` and ``?`` never cross a ``/``, as in file-system globbing.
    """
    out = ["^"]
    i = 0
    in_group = False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append("\\[")
            else:
                body = pattern[i + 1 : j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif ch == "{":
            out.append("(?:")
            in_group = True
        elif ch == "}" and in_group:
            out.append(")")
            in_group = False
        elif ch == "," and in_group:
            out.append("|")
        elif ch == "\\" and i + 1 < len(pattern):
            i += 1
            out.append("\\" + pattern[i] if not pattern[i].isalnum() else pattern[i])
        elif ch.isalnum() or ch in "/_-":
            out.append(ch)
        else:
            out.append("\\" + ch)
        i += 1
    out.append("\\z")
    return "".join(out)


def glob_prefix(pattern: str) -> str:
    """The literal leading part of a glob, usable as a pushed-down prefix filter."""
    for i, ch in enumerate(pattern):
        if ch in "*?[{\\":
            return pattern[:i]
    return pattern
