"""Operators for preparing training text: filtering, scans, deduplication, search and packing.

Each module holds one operator with a general interface over a DataFrame of
documents, vectors or URLs; :mod:`kegline.llm.queries` applies them to whole
stored tables. Work on texts runs in Arrow batches inside Spark tasks.
"""
