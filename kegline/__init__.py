"""kegline: a Spark-native lake pipeline for a paged brewery directory.

The library turns paged JSON API responses into a date-partitioned raw layer,
conforms and normalizes the records into a silver fact through incrementally
maintained lookup tables, keeps the most complete record of each duplicate
identity, and publishes per-batch gold counts and data-quality reports.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function;
I/O lives at the edges in :mod:`kegline.sources`, composite jobs in
:mod:`kegline.plans` and incremental versions in :mod:`kegline.streaming`.
"""

__all__ = ["spec"]
