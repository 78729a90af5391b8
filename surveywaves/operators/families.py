"""Cluster confirmed column matches into families, each holding the wordings of one question."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.names import HEADER, KEY
from surveywaves.operators.components import connected_components
from surveywaves.operators.counts import answered
from surveywaves.operators.crosswalk import SURVEY_KEY, Crosswalk, summarise_surveys
from surveywaves.operators.joins import join_lookup
from surveywaves.operators.versions import get_latest_records
from surveywaves.session import materialize


def join_reviews_to_columns(reviews: DataFrame, columns: DataFrame) -> DataFrame:
    """Unpivot each review's two column references into rows and inner join them to `columns`."""
    column_refs = F.stack(
        F.lit(2), "wave_id_a", "column_no_a", "wave_id_b", "column_no_b"
    ).alias("wave_id", "column_no")
    return reviews.select("review_id", "same_question", column_refs).join(
        columns, ["wave_id", "column_no"]
    )


def get_confirmed_links(crosswalk: Crosswalk, reviews: DataFrame) -> DataFrame:
    """Return the survey id and both keys for each column pair whose latest verdict confirms a match."""
    pair_key = F.sort_array(
        F.array(*[F.array(f"wave_id_{side}", f"column_no_{side}") for side in "ab"])
    )
    verdicts = answered(reviews, "same_question").withColumn("pair", pair_key)
    confirmed = get_latest_records(
        verdicts, ["pair"], ["filed_at", "review_id"]
    ).filter("same_question")
    endpoints = join_reviews_to_columns(
        confirmed, crosswalk.columns.filter(F.col(KEY) != "")
    )
    links = endpoints.groupBy("review_id", "survey_id").agg(
        F.min(KEY).alias("key_a"), F.max(KEY).alias("key_b")
    )
    # A review that references a missing column or spans two surveys has one key per group, so it is filtered out.
    return links.filter(F.col("key_a") != F.col("key_b")).drop("review_id")


def build_wording_families(crosswalk: Crosswalk, reviews: DataFrame) -> DataFrame:
    """Assign each linked key to a family: its connected component, identified by the smallest key.

    A family is `mergeable` (eligible to become an alias) if it has exactly one column in every wave.
    """
    links = get_confirmed_links(crosswalk, reviews).toDF("graph", "a", "b")
    members = materialize(connected_components(links).toDF(*SURVEY_KEY, "family_key"))
    family_keys = ["survey_id", "family_key"]
    coverage = (
        join_lookup(crosswalk.columns, members, SURVEY_KEY)
        .groupBy(*family_keys)
        .agg(
            F.count_distinct(KEY).cast("int").alias("family_size"),
            F.count_distinct("wave_id").cast("int").alias("waves_covered"),
            F.count("*").alias("column_count"),
        )
    )
    wave_count = F.col("wave_count")
    is_mergeable = (F.col("waves_covered") == wave_count) & (
        F.col("column_count") == wave_count
    )
    families = join_lookup(coverage, summarise_surveys(crosswalk.waves), ["survey_id"])
    return join_lookup(members, families, family_keys).select(
        *SURVEY_KEY,
        "family_key",
        "family_size",
        "waves_covered",
        is_mergeable.alias("mergeable"),
    )


def plan_aliases(crosswalk: Crosswalk, reviews: DataFrame) -> DataFrame:
    """Return proposed alias entries for each mergeable family: one row per wave with the exact header."""
    mergeable = (
        build_wording_families(crosswalk, reviews)
        .filter("mergeable")
        .select(*SURVEY_KEY, "family_key")
    )
    alias_name = F.concat(F.lit("alias_"), F.translate("family_key", " ", "_")).alias(
        "alias_name"
    )
    entries = join_lookup(crosswalk.columns, mergeable, SURVEY_KEY)
    return entries.select(
        "survey_id", alias_name, "family_key", "wave_id", "wave_no", "column_no", HEADER
    )
