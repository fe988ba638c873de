"""ASCII slug of free text, computed inside the JVM.

``slug(v)``: strip, lowercase, decompose to NFKD, drop every character with a
non-zero canonical combining class, replace each run outside ``[a-z0-9]`` with
one ``_`` and strip ``_`` at both ends. Nothing is transliterated, so
``Straße`` gives ``stra_e`` and ``Łódź`` gives ``odz``.

Spark has no Unicode normalization function, and a Python UDF would move every
row through a Python worker. Every step above except the final run-collapse
works one code point at a time, so the whole slug is a per-character map
followed by two regular-expression steps. The map is derived once, from
Python's ``unicodedata``, and applied with built-in expressions:

* characters that vanish (combining marks) or become one ASCII letter or digit
  go through a single ``translate``;
* the few hundred characters that expand to several characters containing a
  letter or digit (``ﬁ``, ``½``, ``№``) are looked up per character with
  ``transform`` over ``split(s, '')`` in a constant map, only for strings that
  contain one (found by comparing lengths before and after deleting those
  characters with ``translate``, a hash lookup per character);
* everything else is already outside ``[a-z0-9]`` and becomes ``_``.

Leading and trailing white space needs no separate strip: it turns into a run
of ``_`` at an end, which the last step removes.
"""

from __future__ import annotations

import functools
import re
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_ALNUM_RUN = re.compile(r"[^a-z0-9]+")


def _char_image(ch: str) -> str:
    """What one code point becomes, with every non-alphanumeric run as ``_``."""
    decomposed = unicodedata.normalize("NFKD", ch.lower())
    kept = "".join(c for c in decomposed if unicodedata.combining(c) == 0)
    return _NON_ALNUM_RUN.sub("_", kept)


@functools.lru_cache(maxsize=1)
def slug_tables() -> tuple[str, str, dict[str, str]]:
    """Derive ``(translate_from, translate_to, expansions)`` from ``unicodedata``.

    ``translate_from`` lists the characters rewritten by ``translate``: the first
    ``len(translate_to)`` map one-to-one onto ``translate_to``, the rest vanish.
    ``expansions`` maps each character with a multi-character image that holds
    a letter or digit to that image.
    """
    singles_from: list[str] = [chr(c) for c in range(ord("A"), ord("Z") + 1)]
    singles_to: list[str] = [c.lower() for c in singles_from]
    vanishing: list[str] = []
    expansions: dict[str, str] = {}
    for code in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= code <= 0xDFFF:
            continue
        ch = chr(code)
        if unicodedata.category(ch) == "Cn":
            continue
        image = _char_image(ch)
        if image == "":
            vanishing.append(ch)
        elif image == "_":
            continue
        elif len(image) == 1:
            singles_from.append(ch)
            singles_to.append(image)
        else:
            expansions[ch] = image
    return "".join(singles_from) + "".join(vanishing), "".join(singles_to), expansions


def _sql_text(value: str) -> str:
    """A SQL string literal; expansion keys are single non-ASCII characters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _expansion_map(keys: tuple[str, ...], values: tuple[str, ...]) -> Column:
    """The expansion table as one map literal, parsed by the JVM in one call.

    Building it from a literal column per entry would cost a round trip to the
    JVM for each of its several hundred entries every time a slug is planned.
    """
    return F.expr("map(" + ", ".join(f"{_sql_text(k)}, {_sql_text(v)}" for k, v in zip(keys, values)) + ")")


def slug(col: Column | str) -> Column:
    """Slug of a string column; NULL stays NULL. Non-string input is cast to text.

    Pure-ASCII text (as many characters as UTF-8 bytes) takes a fast path:
    lowercase and one regular expression, which is exactly the table-driven
    result for ASCII. Other text goes through the expansion map and
    ``translate`` first.
    """
    source, target, expansions = slug_tables()
    text = F.col(col) if isinstance(col, str) else col
    text = text.cast("string")
    keys = sorted(expansions)
    lookup = _expansion_map(tuple(keys), tuple(expansions[k] for k in keys))
    expanded = F.array_join(
        F.transform(F.split(text, ""), lambda c: F.coalesce(lookup[c], c)), ""
    )
    has_expansion = F.length(F.translate(text, "".join(keys), "")) != F.length(text)
    folded = F.translate(F.when(has_expansion, expanded).otherwise(text), source, target)
    is_ascii = F.length(text) == F.octet_length(text)
    mapped = F.when(is_ascii, F.lower(text)).otherwise(folded)
    return F.btrim(F.regexp_replace(mapped, "[^a-z0-9]++", "_"), F.lit("_"))
