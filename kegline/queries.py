"""Named queries over a folder of tables, one function each.

Every function takes a session and a folder holding ``<table>.parquet``
files (``raw_breweries``, ``silver_breweries``, ``api_pages``, ``api_meta``,
``run_contexts``, ``brewery_history``, ``next_snapshot`` and the four ``dim_<x>``
lookup tables) and returns a lazy DataFrame. The functions only read; the jobs that publish tables live in
:mod:`kegline.plans.jobs` and :mod:`kegline.streaming`.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.functions.dates import CONTEXT_CANDIDATES, batch_day as batch_day_col
from kegline.operators import (
    approx, history, imputation, lineage, matching, neighbours, overlap, quality, reports,
)
from kegline.plans import jobs
from kegline.session import ensure_checkpoint_dir, read_table
from kegline.sources import api, warehouse
from kegline.spec import DIMENSIONS, norm_column

#: Run day of the snapshot in the table ``next_snapshot``.
NEXT_SNAPSHOT_DAY = "2026-12-28"

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_breweries")


def _silver(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "silver_breweries")


def _dims(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {d: read_table(spark, tables, f"dim_{d}") for d in DIMENSIONS}


# --- normalization -------------------------------------------------------


def slugify(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct place, type and name text of the raw records with its slug."""
    return reports.distinct_text_slugs(_raw(spark, tables))


def slug_collision_report(spark: SparkSession, tables: str) -> DataFrame:
    """Slugs reached by several raw spellings, per dimension."""
    return reports.slug_collision_report(_raw(spark, tables))


def empty_slug_report(spark: SparkSession, tables: str) -> DataFrame:
    """Names and place values whose slug is empty."""
    return reports.empty_slug_report(_raw(spark, tables))


def refresh_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """Lookup tables upserted with every raw key spelling and its slug."""
    return jobs.refreshed_dimension_rows(_raw(spark, tables), _dims(spark, tables))


# --- silver, dedup, gold -------------------------------------------------


def conform_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Raw records with coordinates parsed to doubles."""
    raw = quality.require_rows(_raw(spark, tables), "conform_schema")
    cols = ["run_day", "page", "pos", "id", "name", "brewery_type", "address_1", "address_2", "address_3",
            "city", "state_province", "postal_code", "country", "longitude", "latitude", "phone",
            "website_url", "state", "street"]
    return quality.conform_schema(raw.select(*cols))


def build_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Silver fact from raw records and the stored lookup tables, before dedup."""
    return jobs.build_silver(_raw(spark, tables), _dims(spark, tables))


def incomplete_records(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows dropped by the silver build, with the missing fields named."""
    return jobs.incomplete_records(_raw(spark, tables), _dims(spark, tables))


def deduplicate_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The most complete silver row per batch and identity."""
    return jobs.deduplicate(_silver(spark, tables))


def build_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows per batch and (country, state, city, brewery_type)."""
    return jobs.gold_counts(_silver(spark, tables))


def merge_partial_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Gold counts built from per-chunk partials and merged."""
    return jobs.merged_partial_counts(_silver(spark, tables))


def raw_to_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct breweries per run day and slugged place and type, from raw records."""
    return jobs.raw_to_gold(_raw(spark, tables))


def one_day_run(spark: SparkSession, tables: str) -> DataFrame:
    """Gold of the stored silver after the newest landed day was built again."""
    return jobs.one_day_run(_raw(spark, tables), _silver(spark, tables))


def gold_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """Published brewery counts that late page files changed afterwards."""
    return jobs.gold_restatements(_raw(spark, tables))


def replay_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined raw records looked up again after the missing mappings were added."""
    return jobs.replay_quarantine(_raw(spark, tables), _dims(spark, tables))


def silver_run(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated silver for every landed day, keys as refreshed slugs."""
    return jobs.deduplicate(jobs.build_silver_with_slugs(_raw(spark, tables)))


def row_accounting(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows per day: dropped as incomplete, removed as duplicates, kept, groups."""
    return jobs.row_accounting(_raw(spark, tables))


def completeness_score(spark: SparkSession, tables: str) -> DataFrame:
    """Each silver row scored by its filled non-identity fields."""
    return reports.completeness_rows(_silver(spark, tables))


def country_write_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and distinct states per batch and country partition."""
    return quality.country_write_stats(_silver(spark, tables))


def partition_skew_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, share and rank of each country and state partition per batch."""
    return quality.partition_skew_report(_silver(spark, tables))


def duplicate_group_report(spark: SparkSession, tables: str) -> DataFrame:
    """Duplicated identity groups of stored silver with their completeness ties."""
    return reports.duplicate_group_report(_silver(spark, tables))


def case_variant_names(spark: SparkSession, tables: str) -> DataFrame:
    """Breweries that survive dedup only through case, accent or punctuation differences."""
    return reports.case_variant_names(_silver(spark, tables))


def approx_distinct_breweries(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct breweries per batch and country."""
    return approx.approx_distinct_breweries(_silver(spark, tables))


def approx_completeness_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of completeness per batch and country."""
    return approx.approx_completeness_quantiles(_silver(spark, tables))


def stratified_audit_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Up to 20 random silver rows from every batch and country."""
    return approx.stratified_sample(_silver(spark, tables), 20, seed=7)


# --- raw records -----------------------------------------------------------


def multi_id_breweries(spark: SparkSession, tables: str) -> DataFrame:
    """Identities listed under several ids on one day."""
    return reports.multi_id_breweries(_raw(spark, tables))


def id_identity_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Ids whose rows on one day disagree about identity."""
    return reports.id_identity_conflicts(_raw(spark, tables))


def exact_repeat_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records repeated within one day's landing."""
    return reports.exact_repeat_records(_raw(spark, tables))


def null_rate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Missing and blank values per run day and API field."""
    return quality.null_rate_report(_raw(spark, tables))


def coordinate_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Coordinate status counts per run day and country."""
    return quality.coordinate_quality(_raw(spark, tables))


def postal_code_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Postal code shapes per country."""
    return quality.postal_code_profile(_raw(spark, tables))


def late_landing_report(spark: SparkSession, tables: str) -> DataFrame:
    """Raw page files first readable more than a day after their run day began."""
    return quality.late_landing_report(_raw(spark, tables))


def snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Ids added, removed or changed between consecutive snapshots."""
    return history.snapshot_diff(_raw(spark, tables))


def churn_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly openings, closures and changes per country."""
    return history.churn_by_country(_raw(spark, tables))


def brewery_scd2(spark: SparkSession, tables: str) -> DataFrame:
    """Type-2 history of each brewery id across snapshots."""
    return history.brewery_scd2(_raw(spark, tables))


def scd2_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Stored type-2 history with the newest weekly snapshot merged in."""
    snapshot = read_table(spark, tables, "next_snapshot").withColumn("run_day", F.lit(NEXT_SNAPSHOT_DAY))
    return history.scd2_merge(read_table(spark, tables, "brewery_history"), history.id_states(snapshot), NEXT_SNAPSHOT_DAY)


def brewery_master(spark: SparkSession, tables: str) -> DataFrame:
    """One current record per brewery id, gaps filled with the latest known values."""
    return history.brewery_master(_raw(spark, tables))


def nearest_brewery(spark: SparkSession, tables: str) -> DataFrame:
    """Distance from every located brewery to its nearest neighbour in the same batch."""
    return neighbours.nearest_neighbours(_silver(spark, tables))


def brewery_lifespans(spark: SparkSession, tables: str) -> DataFrame:
    """How long each id stays listed and how often it is interrupted."""
    return history.brewery_lifespans(_raw(spark, tables))


def brewery_type_imputation(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted brewery type for raw records that lack one."""
    return imputation.brewery_type_imputation(_raw(spark, tables))


def duplicate_match_model(spark: SparkSession, tables: str) -> DataFrame:
    """Candidate pairs of ids scored by a learned same-brewery matcher."""
    return matching.duplicate_match_model(_raw(spark, tables))


# --- API responses ---------------------------------------------------------


def page_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Page requests of each valid extraction run."""
    return api.page_plan(read_table(spark, tables, "api_meta"))


def paged_api_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Outcome of each requested page after retries."""
    return api.resolve_pages(read_table(spark, tables, "api_pages"))


def live_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """Every page request of each extraction run, answered by the recorded responses."""
    return api.request_log(read_table(spark, tables, "api_meta"), read_table(spark, tables, "api_pages"))


def fetch_failure_report(spark: SparkSession, tables: str) -> DataFrame:
    """Attempts per run by outcome, with retried and failed pages."""
    return api.fetch_failure_report(read_table(spark, tables, "api_pages"))


def run_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Each run checked against its declared total."""
    return api.run_completeness(read_table(spark, tables, "api_meta"), read_table(spark, tables, "api_pages"))


def raw_json_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Records of successful page bodies with every field as text."""
    return api.raw_json_scan(read_table(spark, tables, "api_pages"))


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Keys that appear in or vanish from API records per landing day."""
    return api.schema_drift_report(read_table(spark, tables, "api_pages"))


def ingest_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Records of every landed page, as the raw layer holds them."""
    return api.landed_records(read_table(spark, tables, "api_meta"), read_table(spark, tables, "api_pages"))


def api_to_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Gold counts from API responses: landed records through the flagship job."""
    return jobs.raw_to_gold(ingest_raw(spark, tables))


def batch_day(spark: SparkSession, tables: str) -> DataFrame:
    """Batch day of each scheduler context."""
    ctx = read_table(spark, tables, "run_contexts")
    return ctx.select("context_id", "dag_id", batch_day_col(list(CONTEXT_CANDIDATES), "tz").alias("run_day"))


def _folder(spark: SparkSession, name: str) -> str:
    """A new folder for a job's tables on shared storage."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def response_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Every failed response with its reason and opening text; the whole bodies are stored in quarantine."""
    stored = jobs.quarantine_responses(read_table(spark, tables, "api_pages"), _folder(spark, "responses"))
    return spark.read.parquet(stored).drop("body")


def batch_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated breweries that any two batches share, answered from one stored summary per batch."""
    root = _folder(spark, "summaries")
    overlap.store_summaries(_silver(spark, tables), root)
    return overlap.batch_overlap(overlap.read_summaries(spark, root))


def record_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed record with the record kept for its brewery and the gold count it feeds."""
    return lineage.record_lineage(_raw(spark, tables))


def type_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """How often, and after how long, breweries move from one type to another."""
    return history.type_transitions(read_table(spark, tables, "brewery_history"))


def warehouse_load(spark: SparkSession, tables: str) -> DataFrame:
    """Stored silver as a star schema: the facts joined to their dimensions, with surrogate keys."""
    root = _folder(spark, "warehouse")
    warehouse.load_batches(_silver(spark, tables), root)
    return warehouse.read_star(spark, root)
