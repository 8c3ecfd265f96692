"""Access to nested arrays and structs of work records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(text) -> Column:
    """True when the text is one valid JSON value and nothing else.

    The parser stops after the first value, so the text is read as the first of two
    elements of an array: anything left over breaks the array or adds to it. The second
    is a hash of the text, which the text can't hold itself.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    end = F.hex(F.xxhash64(_col(text)))
    pair = F.from_json(F.concat(F.lit("["), _col(text), F.lit(',"'), end, F.lit('"]')), "array<string>", strict)
    return F.coalesce((F.size(pair) == 2) & (F.element_at(pair, -1) == end), F.lit(False))


def is_json_object(text) -> Column:
    """True when the text is one valid JSON object (not an array, scalar, truncated
    line, or an object with more text after it)."""
    return F.coalesce(_col(text).rlike(r"^\s*\{"), F.lit(False)) & is_json(text)


def pluck(array, *path: str) -> Column:
    """A nested field of every element, keeping order, repeats and NULLs."""
    def get(x):
        for name in path:
            x = x.getField(name)
        return x
    return F.transform(_col(array), get)


def pluck_nested(array, inner: str, *path: str) -> Column:
    """The same for an array held by each element: an array of arrays."""
    return F.transform(_col(array), lambda e: pluck(e.getField(inner), *path))


def author_names(authorships="authorships") -> Column:
    """Author display names joined with ``", "`` in list order.

    NULL authors and names are skipped and repeats kept; an empty list gives
    ``""`` and a NULL list gives NULL.
    """
    return F.array_join(pluck(authorships, "author", "display_name"), ", ")


def institution_names(authorships="authorships") -> Column:
    """Distinct institution names in first-seen order, joined with ``"; "``.

    One authorship with a NULL institution list makes the whole result NULL,
    while an empty list only contributes nothing.
    """
    nested = pluck_nested(authorships, "institutions", "display_name")
    return F.array_join(F.array_distinct(F.flatten(nested)), "; ")
