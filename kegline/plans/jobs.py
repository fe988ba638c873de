"""Composite jobs: raw records to silver, deduplicated silver and gold counts.

Each job has a pure form (``DataFrame`` in, ``DataFrame`` out) and, where it
publishes tables, a writing form that takes lake paths and returns the
row accounting it observed. The pure forms are what the query catalog and
the streaming jobs reuse.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.functions.dates import utc_day
from kegline.functions.slug import slug
from kegline.operators import history
from kegline.operators.aggregates import group_count, merge_partial_counts, partial_counts_by_part
from kegline.operators.dedup import keep_most_complete
from kegline.operators.dimensions import (
    dimension_lookup,
    dimension_pairs,
    dimension_upsert,
    lookup_miss_counts,
    refresh_dimension,
    refresh_stacked,
    split_dimensions,
    swap_normalized_keys,
)
from kegline.operators.quality import (
    ContractError,
    conform_schema,
    drop_incomplete,
    is_incomplete_raw,
    require_columns,
    require_rows,
)
from kegline.spec import (
    DIMENSIONS,
    GOLD_KEYS,
    IDENTITY,
    PAGES_PER_PART,
    SILVER_COLUMNS,
    norm_column,
)


def part_label(page: Column | str) -> Column:
    """Chunk label of a page: ``10 * floor((page - 1) / 10)``."""
    p = F.col(page) if isinstance(page, str) else page
    return (F.floor((p - 1) / PAGES_PER_PART) * PAGES_PER_PART).cast("int")


def stamp_batch_part(df: DataFrame, day: Column | str = "run_day", page: Column | str = "page") -> DataFrame:
    """Add the ``batch`` label (the run day) and the ``part`` chunk label."""
    d = F.col(day) if isinstance(day, str) else day
    return df.withColumns({"batch": d, "part": part_label(page)})


# ---------------------------------------------------------------------------
# Lookup tables
# ---------------------------------------------------------------------------


def refresh_dimensions(
    records: DataFrame,
    stored: Mapping[str, DataFrame | None],
    normalizer: Callable[[Column], Column] | None = slug,
    dims=DIMENSIONS,
) -> dict[str, DataFrame]:
    """Upsert each lookup table with every non-null key spelling of ``records``.

    ``records`` is only projected to the key column, so one scan feeds the
    four distinct-value aggregations; values are slugged after ``distinct``.
    """
    require_columns(records, dims, "refresh of lookup tables")
    return {d: refresh_dimension(stored.get(d), records, d, normalizer=normalizer) for d in dims}


def refreshed_dimension_rows(records: DataFrame, stored: Mapping[str, DataFrame | None], normalizer=slug) -> DataFrame:
    """Refreshed lookup tables stacked as ``dimension, value, value_norm`` (one scan of ``records``)."""
    return refresh_stacked(records, stored, DIMENSIONS, normalizer)


# ---------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------


def build_silver(raw: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Raw records to the silver fact through the given lookup tables.

    Keys are replaced by their stored mapping (NULL on a miss); rows with a
    NULL name or key are dropped; coordinates become doubles; ``batch`` and
    ``part`` are stamped. Repeated rows stay (deduplication comes later).
    """
    require_columns(raw, ["run_day", "page", *IDENTITY], "silver build")
    conformed = conform_schema(raw)
    joined = dimension_lookup(conformed, dims)
    swapped = swap_normalized_keys(joined, list(dims))
    kept = drop_incomplete(swapped)
    return stamp_batch_part(kept).select(*SILVER_COLUMNS)


def build_silver_with_slugs(raw: DataFrame) -> DataFrame:
    """Silver built as if every key had just been upserted: keys become slugs.

    Equivalent to refreshing the lookup tables with the same records and then
    building silver against them, because a refresh maps every value it sees
    to its slug. No join is needed. Only a NULL key has a NULL slug, so incomplete
    rows are dropped first; a filter on the slugs would compute each of them twice.
    """
    complete = drop_incomplete(conform_schema(raw))
    slugged = complete.withColumns({d: slug(d) for d in DIMENSIONS})
    return stamp_batch_part(slugged).select(*SILVER_COLUMNS)


def incomplete_records(raw: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows the silver build drops, with the failing identity fields named."""
    joined = dimension_lookup(raw.select("run_day", "page", "pos", "id", *IDENTITY), dims)
    looked = joined.withColumns({f"__{d}": F.col(norm_column(d)) for d in dims})
    checks = ["name", *[f"__{d}" for d in dims]]
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c.lstrip("_"))) for c in checks]), lambda x: x.isNotNull()
    )
    out = looked.withColumn("missing", missing).where(F.size("missing") > 0)
    return out.select("run_day", "page", "pos", "id", "name", *dims, "missing")


# ---------------------------------------------------------------------------
# Deduplication and gold
# ---------------------------------------------------------------------------


def deduplicate(silver: DataFrame) -> DataFrame:
    """Per batch and identity, the single most complete silver row."""
    require_columns(silver, ["batch", *IDENTITY], "deduplication")
    return keep_most_complete(silver)


def gold_counts(silver: DataFrame) -> DataFrame:
    """Rows per batch and (country, state, city, brewery_type)."""
    require_columns(silver, ["batch", *GOLD_KEYS], "gold build")
    return group_count(silver).select("batch", *GOLD_KEYS, F.col("count").cast("long").alias("count"))


def merged_partial_counts(silver: DataFrame) -> DataFrame:
    """Gold counts built as per-chunk partials and merged."""
    return merge_partial_counts(partial_counts_by_part(silver))


def raw_to_gold(raw: DataFrame) -> DataFrame:
    """Distinct breweries per run day and slugged (country, state, city, type).

    Identity is the exact name plus the four slugs; rows missing any of them
    are dropped. ``distinct`` then ``count`` keeps both shuffles map-side
    combined, so a city holding a large share of rows is not one hot task.
    """
    keyed = raw.select(
        F.col("run_day").alias("batch"), "name", *[slug(d).alias(d) for d in DIMENSIONS]
    ).dropna()
    breweries = keyed.distinct()
    return breweries.groupBy("batch", *DIMENSIONS).agg(F.count(F.lit(1)).alias("count"))


def gold_restatements(raw: DataFrame) -> DataFrame:
    """Gold counts that changed after their first publication, a day after the run day began.

    A brewery counts as published when its first row had landed by then. Only
    groups with late breweries are returned.
    """
    keyed = raw.select("run_day", "landed_at", "name", *[slug(d).alias(d) for d in DIMENSIONS]).dropna(subset=list(IDENTITY))
    breweries = keyed.groupBy("run_day", *IDENTITY).agg(F.min("landed_at").cast("timestamp_ntz").alias("landed_at"))
    publication = F.col("run_day").cast("timestamp_ntz") + F.expr("INTERVAL 24 HOURS")
    counts = breweries.groupBy("run_day", *DIMENSIONS).agg(
        F.count_if(F.col("landed_at") <= publication).alias("published"), F.count(F.lit(1)).alias("final")
    )
    return counts.withColumn("added", F.col("final") - F.col("published")).where(F.col("added") > 0)


def one_day_run(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Gold of a stored lake after its newest raw day was built again; other batches stay as stored."""
    newest = raw.select(F.max("run_day")).scalar()
    others = gold_counts(silver.where(~F.col("batch").eqNullSafe(newest)))
    return others.unionByName(raw_to_gold(raw.where(F.col("run_day") == newest)))


def quarantined_rows(raw: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows without a name or without a stored mapping for each key, with the mappings found."""
    looked = dimension_lookup(raw, dims)
    return looked.where(F.greatest(*[F.col(c).isNull() for c in ("name", *map(norm_column, dims))]))


def replay_quarantine(raw: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Quarantined rows looked up again once unlisted keys are mapped to their slugs.

    Stored mappings stay as they are. ``recovered`` rows now have a name and all keys.
    """
    held = quarantined_rows(raw.select("run_day", "page", "pos", "id", "name", *DIMENSIONS), dims)
    keys = [norm_column(d) for d in DIMENSIONS]
    found = held.withColumns({norm_column(d): F.coalesce(F.col(norm_column(d)), slug(d)) for d in DIMENSIONS})
    recovered = F.least(*[F.col(c).isNotNull() for c in ("name", *keys)])
    return found.select("run_day", "page", "pos", "id", "name", *keys, recovered.alias("recovered"))


def row_accounting(raw: DataFrame) -> DataFrame:
    """Per run day: input rows, dropped, duplicates removed, kept and gold groups."""
    keyed = raw.select(
        "run_day", "name", *[slug(d).alias(d) for d in DIMENSIONS]
    ).withColumn("complete", ~is_incomplete_raw())
    per_identity = keyed.groupBy("run_day", "complete", "name", *DIMENSIONS).agg(F.count(F.lit(1)).alias("n"))
    per_group = per_identity.groupBy("run_day", "complete", *DIMENSIONS).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("identities")
    )
    per_day = per_group.groupBy("run_day").agg(
        F.sum("n").cast("long").alias("rows_in"),
        F.sum(F.when(~F.col("complete"), F.col("n")).otherwise(0)).cast("long").alias("dropped_incomplete"),
        F.sum(F.when(F.col("complete"), F.col("identities")).otherwise(0)).cast("long").alias("rows_kept"),
        F.count(F.when(F.col("complete"), 1)).alias("gold_groups"),
    )
    complete = F.col("rows_in") - F.col("dropped_incomplete")
    return per_day.select(
        "run_day",
        "rows_in",
        "dropped_incomplete",
        complete.alias("rows_complete"),
        (complete - F.col("rows_kept")).alias("duplicates_removed"),
        "rows_kept",
        "gold_groups",
    )


# ---------------------------------------------------------------------------
# Writing forms
# ---------------------------------------------------------------------------


@dataclass
class JobReport:
    """What a writing job observed, for logs and monitoring."""

    rows: dict[str, int] = field(default_factory=dict)
    written: list[str] = field(default_factory=list)
    warnings: list[str] = field(default_factory=list)
    failures: str | None = None


def refresh_dimensions_job(spark: SparkSession, records: DataFrame, dim_root: str, normalizer=slug) -> JobReport:
    """Upsert and replace the four stored lookup tables from ``records``."""
    from kegline.sources.lake import read_dimensions, write_dimensions

    require_rows(records, "refresh of lookup tables")
    stored = read_dimensions(spark, dim_root)
    tables = refresh_dimensions(records, stored, normalizer)
    # Materialize before replacing, since the new tables are computed from the stored ones.
    tables = {d: materialize(t) for d, t in tables.items()}
    counts = write_dimensions(tables, dim_root)
    return JobReport(rows={f"dim_{d}": n for d, n in counts.items()})


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage through the session's reliable checkpoint directory."""
    from kegline.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def build_silver_job(spark: SparkSession, raw: DataFrame, dim_root: str, silver_root: str) -> JobReport:
    """Build silver from ``raw`` against the stored lookup tables and write it.

    Each batch present is replaced whole. Incomplete rows go to quarantine, a
    table beside silver named ``<silver_root>_quarantine``. A day whose rows are
    all dropped fails; an empty input writes nothing and warns.
    """
    from kegline.sources.lake import read_dimensions, write_quarantine, write_silver

    report = JobReport()
    if raw.isEmpty():
        report.warnings.append("no raw rows: nothing written")
        return report
    dims = read_dimensions(spark, dim_root)
    absent = [d for d, t in dims.items() if t is None]
    if absent:
        raise ContractError(f"silver build: lookup tables missing: {absent}")
    misses = lookup_miss_counts(raw, dims).groupBy("dimension").agg(F.sum("misses").alias("m")).collect()
    report.rows.update({f"misses_{r['dimension']}": int(r["m"]) for r in misses})
    fact = build_silver(raw, dims)
    per_day = (
        raw.groupBy("run_day").agg(F.count(F.lit(1)).alias("n"))
        .join(fact.groupBy(F.col("batch").alias("run_day")).agg(F.count(F.lit(1)).alias("kept")), "run_day", "left")
        .collect()
    )
    days = [r["run_day"] for r in per_day]
    write_quarantine(quarantined_rows(raw, dims), days, f"{silver_root.rstrip('/')}_quarantine")
    empty_days = [r["run_day"] for r in per_day if not r["kept"]]
    if empty_days:
        raise ContractError(f"silver build: every row dropped as incomplete on {sorted(empty_days)}")
    report.rows["rows_in"] = sum(int(r["n"]) for r in per_day)
    report.rows["rows_kept"] = sum(int(r["kept"]) for r in per_day)
    report.rows["rows_dropped"] = report.rows["rows_in"] - report.rows["rows_kept"]
    report.written = write_silver(fact, silver_root)
    return report


def deduplicate_batch_job(spark: SparkSession, silver_root: str, batch: str) -> JobReport:
    """Deduplicate one stored silver batch in place.

    A missing or empty batch changes nothing; a batch lacking an identity
    column fails, naming the batch.
    """
    from kegline.sources.lake import path_exists, read_batch_text_keys, write_silver

    report = JobReport()
    path = f"{silver_root.rstrip('/')}/batch={batch}"
    if not path_exists(spark, path):
        report.warnings.append(f"batch {batch}: no silver directory")
        return report
    stored = read_batch_text_keys(spark, silver_root, batch)
    if stored.isEmpty():
        report.warnings.append(f"batch {batch}: empty")
        return report
    require_columns(stored, ["batch", *IDENTITY], f"deduplication of batch {batch}")
    stored = stored.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("country", "state")})
    deduped = materialize(keep_most_complete(stored))
    before = stored.count()
    after = deduped.count()
    report.rows.update({"rows_before": before, "rows_after": after, "rows_removed": before - after})
    report.written = write_silver(deduped, silver_root)
    return report


def build_gold_job(spark: SparkSession, silver_root: str, gold_root: str, batch: str) -> JobReport:
    """Count one silver batch into its gold table (one Parquet file).

    A missing or empty batch gives an empty five-column table; rows lacking a
    key column fail.
    """
    from kegline.sources.lake import path_exists, read_batch_text_keys, write_empty_gold, write_gold

    report = JobReport()
    path = f"{silver_root.rstrip('/')}/batch={batch}"
    silver = read_batch_text_keys(spark, silver_root, batch) if path_exists(spark, path) else None
    if silver is None or silver.isEmpty():
        write_empty_gold(spark, gold_root, batch)
        report.rows.update({"groups": 0, "rows": 0})
        return report
    require_columns(silver, GOLD_KEYS, f"gold build of batch {batch}")
    silver = silver.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("country", "state")})
    counts = materialize(gold_counts(silver.withColumn("batch", F.lit(batch))))
    agg = counts.agg(F.count(F.lit(1)).alias("g"), F.sum("count").alias("r")).first()
    report.rows.update({"groups": int(agg["g"]), "rows": int(agg["r"] or 0)})
    report.written = write_gold(counts, gold_root)
    return report


def _silver_stage(spark: SparkSession, raw: DataFrame, root: str, report: JobReport, allow_empty_days: bool) -> DataFrame:
    """Refresh lookups, build and deduplicate silver, write it; return the deduplicated rows.

    Incomplete rows are set aside in ``<root>/silver_quarantine``.
    A day whose rows are all incomplete would leave its old batch in place, so
    it fails by name unless ``allow_empty_days``.
    """
    from kegline.sources.lake import read_dimensions, write_dimensions, write_quarantine, write_silver

    stored = read_dimensions(spark, f"{root}/dim")
    stacked = materialize(refresh_stacked(raw, stored))
    sizes = {r["dimension"]: int(r["count"]) for r in stacked.groupBy("dimension").count().collect()}
    sizes = {d: sizes.get(d, 0) for d in DIMENSIONS}
    written = write_dimensions(split_dimensions(stacked), f"{root}/dim", sizes)
    report.rows.update({f"dim_{d}": n for d, n in written.items()})
    # After the refresh every non-null key maps to its slug, so only NULL keys miss.
    totals = raw.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~is_incomplete_raw()).alias("complete"),
        *[F.count_if(F.col(d).isNull()).alias(d) for d in DIMENSIONS],
    ).first()
    report.rows.update({f"misses_{d}": int(totals[d]) for d in DIMENSIONS})
    deduped = materialize(deduplicate(build_silver_with_slugs(raw)))
    days = {r["run_day"] for r in raw.select("run_day").distinct().collect()}
    write_quarantine(raw.where(is_incomplete_raw()), sorted(days), f"{root}/silver_quarantine")
    kept_by_day = {r["batch"]: int(r["count"]) for r in deduped.groupBy("batch").count().collect()}
    empty = sorted(days - set(kept_by_day))
    if empty and not allow_empty_days:
        raise ContractError(f"silver build: every row dropped as incomplete on {empty}")
    rows_in, kept_rows = int(totals["rows"]), int(totals["complete"])
    kept = sum(kept_by_day.values())
    report.rows.update(
        {"rows_in": rows_in, "dropped_incomplete": rows_in - kept_rows, "duplicates_removed": kept_rows - kept, "rows_kept": kept}
    )
    report.written = write_silver(deduped, f"{root}/silver")
    return deduped


def silver_run_job(spark: SparkSession, raw: DataFrame, lake_root: str) -> JobReport:
    """The silver stage for every day in ``raw``: refresh lookups, write deduplicated silver.

    Each batch present is replaced whole. ``report.written`` lists the
    finished batch directories, the signal for the gold stage to count them.
    """
    report = JobReport()
    if raw.isEmpty():
        report.warnings.append("no raw rows: nothing written")
        return report
    _silver_stage(spark, raw, lake_root.rstrip("/"), report, allow_empty_days=False)
    return report


def raw_to_gold_job(spark: SparkSession, raw: DataFrame, lake_root: str, allow_empty_days: bool = False) -> JobReport:
    """The flagship job: refresh lookups, write deduplicated silver and gold.

    ``raw`` holds landed raw records with ``run_day`` and ``page``. The lookup
    tables under ``lake_root/dim`` are refreshed first. Every key value of
    ``raw`` is then mapped to its slug by the refreshed tables, so silver is
    built with the slug directly instead of reading the tables back and
    joining. Silver is deduplicated before its only write, and gold is counted
    from the deduplicated silver. Each batch present in ``raw`` is replaced
    whole; other batches are untouched. A day whose rows are all incomplete
    fails, unless ``allow_empty_days`` says that complete rows may still come.
    Returns rows dropped and duplicates removed.
    """
    from kegline.sources.lake import write_gold

    root = lake_root.rstrip("/")
    report = JobReport()
    if raw.isEmpty():
        report.warnings.append("no raw rows: nothing written")
        return report
    deduped = _silver_stage(spark, raw, root, report, allow_empty_days)
    counts = materialize(gold_counts(deduped))
    write_gold(counts, f"{root}/gold")
    report.rows["gold_groups"] = counts.count()
    return report


def one_day_job(spark: SparkSession, lake_root: str, day: str | None = None) -> JobReport:
    """Silver and gold of one landed day, by default the newest; other batches keep their files."""
    from kegline.sources.lake import newest_raw_day, raw_records_from_pages, read_raw_pages

    root = lake_root.rstrip("/")
    day = day or newest_raw_day(spark, f"{root}/raw")
    if day is None:
        return JobReport(warnings=["no raw rows: nothing written"])
    return raw_to_gold_job(spark, raw_records_from_pages(read_raw_pages(spark, f"{root}/raw", day)), root)


def merge_history_job(spark: SparkSession, snapshot: DataFrame, history_path: str, day: str) -> JobReport:
    """Merge the full listing of ``day`` into the stored type-2 history.

    An empty snapshot fails and leaves the history as it was; a history that
    does not exist yet begins with the snapshot.
    """
    from kegline.sources.lake import path_exists, replace_table

    require_rows(snapshot, f"history merge of {day}")
    columns = ", ".join(f"{c} string" for c in ("id", "valid_from", "valid_to", *history.SCD2_ATTRIBUTES))
    known = path_exists(spark, history_path)
    stored = spark.read.parquet(history_path) if known else spark.createDataFrame([], columns)
    states = history.id_states(snapshot.withColumn("run_day", F.lit(day)))
    replace_table(history.scd2_merge(stored, states, day), history_path)
    totals = spark.read.parquet(history_path).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_current").alias("open")).first()
    return JobReport(rows={"versions": int(totals["n"]), "open_versions": int(totals["open"])}, written=[history_path])


def replay_quarantine_job(spark: SparkSession, lake_root: str) -> JobReport:
    """Recover quarantined rows by mapping their unlisted keys; recount the batches they join.

    Stored mappings are never changed. Quarantine is written last, so a run
    that was interrupted can simply be repeated.
    """
    from kegline.sources.lake import read_dimensions, read_quarantine, read_silver, write_dimensions, write_gold, write_quarantine, write_silver

    root = lake_root.rstrip("/")
    held = materialize(read_quarantine(spark, f"{root}/silver_quarantine"))
    days = [r["run_day"] for r in held.select("run_day").distinct().collect()]
    if not days:
        return JobReport(warnings=["quarantine is empty: nothing written"])
    stored = read_dimensions(spark, f"{root}/dim")
    # The stored table takes the place of the newer pairs, so its mappings win.
    tables = {
        d: materialize(dimension_pairs(held, d) if stored[d] is None else dimension_upsert(dimension_pairs(held, d), stored[d], d))
        for d in DIMENSIONS
    }
    write_dimensions(tables, f"{root}/dim")
    recovered = materialize(build_silver(held, tables))
    touched = [r["batch"] for r in recovered.select("batch").distinct().collect()]
    report = JobReport(rows={"held": held.count(), "recovered": recovered.count()})
    if touched:
        silver = read_silver(spark, f"{root}/silver", batches=touched)
        deduped = materialize(deduplicate(recovered if silver is None else recovered.unionByName(silver)))
        report.written = write_silver(deduped, f"{root}/silver")
        write_gold(gold_counts(deduped), f"{root}/gold")
    write_quarantine(quarantined_rows(held, tables), days, f"{root}/silver_quarantine")
    return report


def live_extraction_job(
    spark: SparkSession, total_url: str, pages_url: str, lake_root: str, extraction: str | None = None, **options
) -> JobReport:
    """Ask a live API for its total, fetch every page with retries and land the good ones.

    ``options`` are those of :func:`kegline.sources.paged_api.fetch_missing_pages`. The
    table that ``report.failures`` names logs all requests. ``report.written``
    lists the landed days, the signal for :func:`one_day_job`. A page that
    failed for good fails the run by its URL, after the others have landed.

    ``extraction`` names the run, such as the scheduler's run id. Another call with
    the same name fetches only what a stopped or failed run still lacks.
    """
    from kegline.sources import paged_api
    from kegline.sources.lake import write_raw_pages

    total = paged_api.fetch_total(total_url, **options)
    if total == 0:
        return JobReport(warnings=["the API lists no records: no pages to fetch"])
    root = f"{lake_root.rstrip('/')}/raw"
    report = JobReport(failures=f"{root}/_requests/{extraction or uuid.uuid4().hex}")
    # Every action on the source fetches again, so its answers are stored first.
    pages = paged_api.fetch_missing_pages(spark, pages_url, total, report.failures, **options)
    landed = pages.where(F.col("status") == "ok").select(utc_day("fetched_at").alias("run_day"), "page", "body")
    _count_landed(write_raw_pages(landed, root), report)
    paged_api.require_all_pages(pages, report.failures)
    return report


def _count_landed(files: DataFrame, report: JobReport) -> None:
    """Write the page files and note landed days, pages and records: one row per day comes back."""
    days = files.groupBy("run_day").agg(F.count(F.lit(1)).alias("pages"), F.sum("records").alias("records")).collect()
    report.written = sorted(r["run_day"] for r in days)
    report.rows["pages"] = sum(r["pages"] for r in days)
    report.rows["records"] = sum(r["records"] for r in days)


def quarantine_responses(api_pages: DataFrame, raw_root: str) -> str:
    """Store every failed response with URL, reason, opening text and whole body in a new table under ``raw_root``; returns its path."""
    from kegline.sources import api

    # Spark's readers of the raw layer skip folders that begin with an underscore.
    path = f"{raw_root.rstrip('/')}/_quarantine/{uuid.uuid4().hex}"
    api.failed_responses(api_pages).write.parquet(path)
    return path


def ingest_raw_job(spark: SparkSession, api_meta: DataFrame, api_pages: DataFrame, raw_root: str) -> JobReport:
    """Land every valid page of the recorded runs into the raw layer.

    Runs with an invalid metadata total and runs with a planned page that
    never landed are failed: each one is a row of the table ``report.failures``
    names, with the URL and failure kind of every missing page. Their landed
    pages are still written. A rerun replaces the files of the same day and page.
    """
    from kegline.sources import api
    from kegline.sources.lake import write_raw_pages

    report = JobReport()
    invalid = api.invalid_runs(api_meta).select("run_id", F.lit("invalid metadata total").alias("failure"))
    plan = api.page_plan(api_meta)
    outcome = api.resolve_pages(api_pages).select("run_id", "page", "status", "last_failure")
    missing = plan.join(outcome, ["run_id", "page"], "left").where(F.coalesce(F.col("status"), F.lit("failed")) != "ok")
    pages = missing.select("run_id", "page", "url", F.coalesce("last_failure", F.lit("not fetched")).alias("failure"))
    # Spark's readers skip folders that begin with an underscore.
    report.failures = f"{raw_root.rstrip('/')}/_failures/{uuid.uuid4().hex}"
    invalid.unionByName(pages, allowMissingColumns=True).write.parquet(report.failures)
    kinds = spark.read.parquet(report.failures).groupBy("failure").agg(F.count(F.lit(1)).alias("n")).orderBy("failure")
    report.warnings += [f"{r['failure']}: {r['n']}, listed in {report.failures}" for r in kinds.collect()]
    quarantine = quarantine_responses(api_pages, raw_root)
    failed = spark.read.parquet(quarantine).count()
    if failed:
        report.warnings.append(f"failed responses: {failed}, kept in {quarantine}")
    if plan.isEmpty():
        report.warnings.append("no pages to fetch")
    _count_landed(write_raw_pages(api.landed_pages(api_meta, api_pages), raw_root), report)
    return report


def api_to_gold_job(spark: SparkSession, api_meta: DataFrame, api_pages: DataFrame, lake_root: str) -> JobReport:
    """The weekly chain: land pages, then refresh lookups, write silver and gold of the landed days."""
    from kegline.sources.lake import raw_records_from_pages, read_raw_pages

    root = lake_root.rstrip("/")
    landing = ingest_raw_job(spark, api_meta, api_pages, f"{root}/raw")
    if not landing.written:
        return landing
    raw = raw_records_from_pages(read_raw_pages(spark, f"{root}/raw", *landing.written))
    report = raw_to_gold_job(spark, raw, root)
    report.warnings = landing.warnings + report.warnings
    report.failures = landing.failures
    report.rows.update({f"landed_{k}": v for k, v in landing.rows.items()})
    return report


# Reference SQL (DuckDB dialect, tables as views under their names) for tests.
# ``slug(x)`` stands for the slug defined in :mod:`kegline.functions.slug`; tests
# register its Python definition as a DuckDB function.

RAW_TO_GOLD_SQL = """
WITH k AS (
  SELECT DISTINCT run_day AS batch, name, slug(country) AS country, slug(state) AS state, slug(city) AS city,
         slug(brewery_type) AS brewery_type
  FROM raw_breweries
  WHERE name IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND brewery_type IS NOT NULL)
SELECT batch, country, state, city, brewery_type, CAST(count(*) AS BIGINT) AS count FROM k GROUP BY ALL
"""

RESTATEMENTS_SQL = """
WITH k AS (
  SELECT run_day, name, slug(country) AS country, slug(state) AS state, slug(city) AS city, slug(brewery_type) AS brewery_type,
         landed_at <= CAST(run_day AS TIMESTAMP) + INTERVAL 24 HOUR AS in_time
  FROM raw_breweries
  WHERE name IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND brewery_type IS NOT NULL),
c AS (SELECT run_day, country, state, city, brewery_type, count(DISTINCT name) FILTER (WHERE in_time) AS published,
             count(DISTINCT name) AS final FROM k GROUP BY ALL)
SELECT *, final - published AS added FROM c WHERE final <> published
"""

ONE_DAY_SQL = "WITH g AS (" + RAW_TO_GOLD_SQL + """)
SELECT * FROM g WHERE batch = (SELECT max(run_day) FROM raw_breweries)
UNION ALL
SELECT batch, country, state, city, brewery_type, count(*) FROM silver_breweries
WHERE batch <> (SELECT max(run_day) FROM raw_breweries) GROUP BY ALL
"""

REPLAY_SQL = """
WITH j AS (
  SELECT r.*, dc.country_norm AS c, ds.state_norm AS s, dci.city_norm AS ci, dt.brewery_type_norm AS t
  FROM raw_breweries r
  LEFT JOIN dim_country dc ON r.country = dc.country
  LEFT JOIN dim_state ds ON r.state = ds.state
  LEFT JOIN dim_city dci ON r.city = dci.city
  LEFT JOIN dim_brewery_type dt ON r.brewery_type = dt.brewery_type)
SELECT run_day, page, pos, id, name, coalesce(c, slug(country)), coalesce(s, slug(state)), coalesce(ci, slug(city)),
       coalesce(t, slug(brewery_type)),
       name IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND brewery_type IS NOT NULL
FROM j WHERE name IS NULL OR c IS NULL OR s IS NULL OR ci IS NULL OR t IS NULL
"""

ROW_ACCOUNTING_SQL = """
WITH r AS (SELECT run_day, name, slug(country) AS c, slug(state) AS s, slug(city) AS ci, slug(brewery_type) AS t,
                  (name IS NULL OR country IS NULL OR state IS NULL OR city IS NULL OR brewery_type IS NULL) AS bad
           FROM raw_breweries),
d AS (SELECT run_day, count(*) AS rows_in, count(*) FILTER (WHERE bad) AS dropped FROM r GROUP BY run_day),
i AS (SELECT run_day, count(DISTINCT (name, c, s, ci, t)) AS kept, count(DISTINCT (c, s, ci, t)) AS groups
      FROM r WHERE NOT bad GROUP BY run_day)
SELECT d.run_day, CAST(rows_in AS BIGINT), CAST(dropped AS BIGINT), CAST(rows_in - dropped AS BIGINT),
       CAST(rows_in - dropped - coalesce(kept, 0) AS BIGINT), CAST(coalesce(kept, 0) AS BIGINT), CAST(coalesce(groups, 0) AS BIGINT)
FROM d LEFT JOIN i USING (run_day)
"""

BUILD_SILVER_SQL = """
WITH j AS (
  SELECT r.*, dc.country_norm, ds.state_norm, dci.city_norm, dt.brewery_type_norm
  FROM raw_breweries r
  LEFT JOIN dim_country dc ON r.country = dc.country
  LEFT JOIN dim_state ds ON r.state = ds.state
  LEFT JOIN dim_city dci ON r.city = dci.city
  LEFT JOIN dim_brewery_type dt ON r.brewery_type = dt.brewery_type)
SELECT id, name, address_1, address_2, address_3, state_province, postal_code,
       CASE WHEN regexp_full_match(longitude, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')
              OR regexp_full_match(lower(longitude), '\\s*[+-]?(inf|infinity)\\s*')
            THEN CAST(trim(longitude) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_full_match(latitude, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')
              OR regexp_full_match(lower(latitude), '\\s*[+-]?(inf|infinity)\\s*')
            THEN CAST(trim(latitude) AS DOUBLE) END AS latitude,
       phone, website_url, street, country_norm AS country, state_norm AS state, city_norm AS city,
       brewery_type_norm AS brewery_type, run_day AS batch, CAST(10 * ((page - 1) // 10) AS INTEGER) AS part
FROM j
WHERE name IS NOT NULL AND country_norm IS NOT NULL AND state_norm IS NOT NULL AND city_norm IS NOT NULL
  AND brewery_type_norm IS NOT NULL
"""

INCOMPLETE_RECORDS_SQL = """
WITH j AS (
  SELECT r.run_day, r.page, r.pos, r.id, r.name, r.country, r.state, r.city, r.brewery_type,
         dc.country_norm, ds.state_norm, dci.city_norm, dt.brewery_type_norm
  FROM raw_breweries r
  LEFT JOIN dim_country dc ON r.country = dc.country
  LEFT JOIN dim_state ds ON r.state = ds.state
  LEFT JOIN dim_city dci ON r.city = dci.city
  LEFT JOIN dim_brewery_type dt ON r.brewery_type = dt.brewery_type),
m AS (
  SELECT *, list_filter([CASE WHEN name IS NULL THEN 'name' END, CASE WHEN country_norm IS NULL THEN 'country' END,
                         CASE WHEN state_norm IS NULL THEN 'state' END, CASE WHEN city_norm IS NULL THEN 'city' END,
                         CASE WHEN brewery_type_norm IS NULL THEN 'brewery_type' END], lambda x: x IS NOT NULL) AS missing
  FROM j)
SELECT run_day, page, pos, id, name, country, state, city, brewery_type, missing FROM m WHERE len(missing) > 0
"""

REFRESH_DIMENSIONS_SQL = """
WITH seen AS (
  SELECT DISTINCT 'country' AS dimension, country AS value FROM raw_breweries WHERE country IS NOT NULL
  UNION SELECT DISTINCT 'state', state FROM raw_breweries WHERE state IS NOT NULL
  UNION SELECT DISTINCT 'city', city FROM raw_breweries WHERE city IS NOT NULL
  UNION SELECT DISTINCT 'brewery_type', brewery_type FROM raw_breweries WHERE brewery_type IS NOT NULL),
stored AS (
  SELECT 'country' AS dimension, country AS value, country_norm AS value_norm FROM dim_country
  UNION ALL SELECT 'state', state, state_norm FROM dim_state
  UNION ALL SELECT 'city', city, city_norm FROM dim_city
  UNION ALL SELECT 'brewery_type', brewery_type, brewery_type_norm FROM dim_brewery_type)
SELECT dimension, value, slug(value) AS value_norm FROM seen
UNION ALL
SELECT s.dimension, s.value, s.value_norm FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM seen n WHERE n.dimension = s.dimension AND n.value = s.value)
"""
