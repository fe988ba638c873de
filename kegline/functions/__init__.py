"""Column functions: slug, type coercion, completeness and dates."""

from kegline.functions.dates import batch_day, date_partition_keys, padded_page, raw_page_path
from kegline.functions.slug import slug

__all__ = [
    "batch_day",
    "date_partition_keys",
    "padded_page",
    "raw_page_path",
    "slug",
]
