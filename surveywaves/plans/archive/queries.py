"""Reconcile and audit the headers in `archive_waves` across the waves of each survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveywaves.names import CODE, TEXT
from surveywaves.operators import audit
from surveywaves.operators.crosswalk import (
    Crosswalk,
    build_keyed_columns,
    parse_headers,
    explode_headers,
    summarise_wordings,
)
from surveywaves.operators.drift import compute_questionnaire_drift
from surveywaves.operators.families import plan_aliases, build_wording_families
from surveywaves.operators.similarity import find_near_duplicate_keys
from surveywaves.sources.tables import read_archive, read_table


def _load_crosswalk(spark: SparkSession, data_dir: str) -> Crosswalk:
    return Crosswalk.materialized(read_archive(spark, data_dir))


def header_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each header into question code and question text using its wave's header style."""
    headers_df = explode_headers(read_archive(spark, data_dir))
    return parse_headers(headers_df).select("wave_id", "column_no", CODE, TEXT, "fits")


def question_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised key of each distinct wording and the number of wordings that share it."""
    return summarise_wordings(read_archive(spark, data_dir))


def questions_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the questions present in every wave of their survey."""
    return Crosswalk.of(read_archive(spark, data_dir)).complete_questions()


def questions_ambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the waves in which multiple columns share the key of an otherwise complete question."""
    return _load_crosswalk(spark, data_dir).ambiguous_questions()


def questions_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each safely matched question to its Bronze source column in each wave."""
    return _load_crosswalk(spark, data_dir).safe_questions()


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each survey's columns and its complete, ambiguous, safe and nearly complete questions."""
    return Crosswalk.of(read_archive(spark, data_dir)).summary()


def lost_alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the questions missing from exactly one wave, which may need a manual alias."""
    return audit.lost_questions(_load_crosswalk(spark, data_dir))


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three candidate alias headers for each question missing from exactly one wave."""
    return audit.suggest_aliases(_load_crosswalk(spark, data_dir))


def ambiguity_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which ambiguous options become unique when qualified by their parent question."""
    return audit.qualify_by_parent(_load_crosswalk(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questionnaire changes between consecutive waves."""
    return compute_questionnaire_drift(read_archive(spark, data_dir))


def similar_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a near-duplicate wording for each question across the whole archive, where one exists."""
    return find_near_duplicate_keys(build_keyed_columns(read_archive(spark, data_dir)))


def alias_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wordings connected by confirmed matches into families, and flag those eligible for an alias."""
    return build_wording_families(
        _load_crosswalk(spark, data_dir), read_table(spark, data_dir, "alias_reviews")
    )


def alias_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alias entries that map each eligible wording family to its exact source header in every wave."""
    return plan_aliases(
        _load_crosswalk(spark, data_dir), read_table(spark, data_dir, "alias_reviews")
    )
