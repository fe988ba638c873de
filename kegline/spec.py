"""Column roles of the brewery directory.

The pipeline is driven by three roles: dimension keys (normalized through
lookup tables), the identity that deduplication collapses on, and the fields
that count towards a record's completeness.
"""

from __future__ import annotations

# The sixteen fields of one API record, in the order the API publishes them.
API_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

# Keys normalized through the four lookup tables.
DIMENSIONS = ("country", "state", "city", "brewery_type")

# A brewery's identity within one batch: exact name plus the normalized keys.
IDENTITY = ("name",) + DIMENSIONS

# Group keys of the gold table.
GOLD_KEYS = DIMENSIONS

# Coordinates, landed as text and conformed to doubles.
COORDINATES = ("longitude", "latitude")

# Raw-layer location of a record: the batch day, the page file and the index in it.
RAW_LOCATION = ("run_day", "page", "pos")

# Silver fact column order: non-key fields, then the normalized keys, then batch labels.
SILVER_COLUMNS = (
    "id",
    "name",
    "address_1",
    "address_2",
    "address_3",
    "state_province",
    "postal_code",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "street",
    "country",
    "state",
    "city",
    "brewery_type",
    "batch",
    "part",
)

# Fields scored by completeness: every silver column outside identity and batch.
SCORED_FIELDS = tuple(c for c in SILVER_COLUMNS if c not in IDENTITY and c != "batch")

GOLD_COLUMNS = ("batch",) + GOLD_KEYS + ("count",)

# Records per API page.
PER_PAGE = 200

# Pages per silver chunk; ``part`` labels the chunk by its first page offset.
PAGES_PER_PART = 10


def norm_column(dimension: str) -> str:
    """Name of the normalized column of a lookup table."""
    return f"{dimension}_norm"
