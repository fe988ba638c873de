"""The slug of one text in plain Python, against which tests hold the Spark expression."""

from __future__ import annotations

import re
import unicodedata


def python_slug(value: str | None) -> str | None:
    """Letters a-z and digits after decomposition, with every other run as one underscore inside the text."""
    if value is None:
        return None
    letters = [c for c in unicodedata.normalize("NFKD", value.strip().lower()) if not unicodedata.combining(c)]
    return "_".join(re.findall("[a-z0-9]+", "".join(letters)))
