"""Gold tables and their reports, computed directly from `responses`, including duplicates and superseded versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveywaves.labour import marts, reports
from surveywaves.labour import questions as q
from surveywaves.operators.alignment import union_tables
from surveywaves.operators.cleaning import build_cleaned_silver
from surveywaves.plans.common import (
    GOLD_MEASURES,
    read_mart,
    standardise_key_columns,
    normalize_column_names,
    with_common_measures,
)
from surveywaves.session import materialize
from surveywaves.sources.tables import read_bands, read_survey


def gold_gender_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents by seniority and gender, pooled across waves."""
    return read_mart(spark, data_dir, marts.GENDER_BY_LEVEL)


def gold_salary_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and mean salary per wave and seniority."""
    return read_mart(spark, data_dir, marts.SALARY_BY_LEVEL, with_bands=True)


def gold_llm_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute LLM adoption per wave among respondents who were asked."""
    return read_mart(spark, data_dir, marts.LLM_ADOPTION)


def gold_tech_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adoption rate of each listed technology present in Silver, pooled across waves."""
    return read_mart(spark, data_dir, marts.TECH_ADOPTION)


def gold_region_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents by home region and seniority, pooled across waves."""
    return normalize_column_names(read_mart(spark, data_dir, marts.REGION_BY_LEVEL))


def gold_salary_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median salary of each role that meets the minimum group size for publication."""
    return normalize_column_names(
        read_mart(spark, data_dir, marts.SALARY_BY_ROLE, with_bands=True)
    )


def gold_salary_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median salary per education level."""
    return normalize_column_names(
        read_mart(spark, data_dir, marts.SALARY_BY_EDUCATION, with_bands=True)
    )


def gold_work_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents by wave and work model. The question needs a manual alias to match across all waves."""
    return read_mart(spark, data_dir, marts.WORK_MODEL)


def report_llm_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report LLM adoption by wave."""
    return reports.llm_trend(read_mart(spark, data_dir, marts.LLM_ADOPTION))


def report_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gender shares by seniority level."""
    return reports.gender_share(read_mart(spark, data_dir, marts.GENDER_BY_LEVEL))


def report_top_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five best-paid roles."""
    return reports.top_roles(
        read_mart(spark, data_dir, marts.SALARY_BY_ROLE, with_bands=True)
    )


def report_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median salary trend across waves for the three main seniority levels."""
    return reports.salary_trend(
        read_mart(spark, data_dir, marts.SALARY_BY_LEVEL, with_bands=True)
    )


def report_education_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank education levels by median salary."""
    return normalize_column_names(
        reports.education_pay(
            read_mart(spark, data_dir, marts.SALARY_BY_EDUCATION, with_bands=True)
        )
    )


def report_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank home regions by respondent count."""
    return reports.region_totals(read_mart(spark, data_dir, marts.REGION_BY_LEVEL))


def report_work_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report respondent counts by wave and work model."""
    return reports.work_model(read_mart(spark, data_dir, marts.WORK_MODEL))


def report_tech_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank technologies by adoption rate."""
    return reports.tech_ranking(read_mart(spark, data_dir, marts.TECH_ADOPTION))


def _compute_gold_metrics(salaries_df: DataFrame) -> DataFrame:
    """Unpivot every Gold table that can be built into one row per table, key and measure."""

    def unpivot_mart(mart: marts.Mart) -> DataFrame:
        mart_df = with_common_measures(mart.build(salaries_df))
        map_args = [
            expr
            for name in GOLD_MEASURES
            if name in mart_df.columns
            for expr in (F.lit(name), mart_df[name])
        ]
        measures = F.explode(F.create_map(*map_args).cast("map<string,double>")).alias(
            "medida", "value"
        )
        return mart_df.select(
            F.lit(mart.name).alias("tabela"),
            *standardise_key_columns(mart.keys),
            measures,
        )

    return union_tables(
        [
            unpivot_mart(mart)
            for mart in marts.MARTS
            if mart.can_be_built_from(salaries_df.columns)
        ]
    )


def cleaned_gold_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Gold measure before and after cleaning.

    Cleaning drops superseded versions and duplicates, and standardises spelling variants.
    """
    survey = read_survey(spark, data_dir)
    bands = read_bands(spark, data_dir)
    optional_questions = survey.layout.present(
        [question for mart in marts.MARTS for question in mart.reads]
    )
    questions = sorted({*marts.REQUIRED_QUESTIONS, *optional_questions})
    silver_by_side = {
        "original": survey.silver(questions),
        "cleaned": build_cleaned_silver(
            survey,
            questions,
            survey.layout.without(q.TOKEN, q.DURATION),
            q.CATEGORICAL_QUESTIONS,
        ),
    }
    metric_dfs = [
        _compute_gold_metrics(
            materialize(marts.with_salary(silver_df, bands))
        ).withColumn("side", F.lit(side))
        for side, silver_df in silver_by_side.items()
    ]
    presence = (
        F.when(F.count("*") > 1, "both")
        .otherwise(F.concat(F.lit("only_"), F.max("side")))
        .alias("presence")
    )
    value_cols = [
        F.max(F.when(F.col("side") == side, F.col("value"))).alias(f"{side}_value")
        for side in silver_by_side
    ]
    comparison_df = (
        union_tables(metric_dfs)
        .groupBy("tabela", "chave_1", "chave_2", "medida")
        .agg(presence, *value_cols)
    )
    return comparison_df.withColumn(
        "difference", F.col("cleaned_value") - F.col("original_value")
    )
