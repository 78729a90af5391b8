"""Run the full pipeline, from each wave's raw CSV directory to the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveywaves.jobs.gold import publish_gold, run_gold
from surveywaves.jobs.silver import run_silver
from surveywaves.labour.questions import SALARY_BANDS
from surveywaves.labour.reports import REPORTS, Report
from surveywaves.session import run_concurrently
from surveywaves.sources.catalog import has_namespace, list_tables, qualify_table_name
from surveywaves.sources.storage import Folders
from surveywaves.spec import SurveySpec

STAGES = ("silver", "gold", "publish", "reports")


def run_reports(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """Run each report whose Gold table is registered in `namespace`."""
    registered_tables = list_tables(spark, namespace)

    def run_report(report: Report) -> tuple[str, DataFrame]:
        return report.name, report.build(
            spark.table(qualify_table_name(namespace, report.mart.name))
        )

    return dict(
        run_concurrently(
            spark,
            run_report,
            [report for report in REPORTS if report.mart.name in registered_tables],
        )
    )


def run_survey(
    spark: SparkSession,
    spec: SurveySpec,
    root: str,
    namespace: str,
    start: str = STAGES[0],
) -> dict[str, DataFrame]:
    """Run the pipeline from the `start` stage and return the reports keyed by name.

    Stages share only persisted files and catalog entries, and each overwrites its own output, so it is safe
    to restart from the failed stage or any earlier one. Gold is re-registered if the namespace is missing
    from the catalog, which happens after every session restart when there is no metastore.
    """
    if start not in STAGES:
        raise ValueError(f"the stage to start from must be one of {STAGES}")
    stages_to_run = STAGES[STAGES.index(start) :]
    if "silver" in stages_to_run:
        run_silver(spark, spec, root)
    if "gold" in stages_to_run:
        run_gold(spark, Folders(root).silver, root, spec.bands or SALARY_BANDS)
    if "publish" in stages_to_run or not has_namespace(spark, namespace):
        publish_gold(spark, root, namespace)
    return run_reports(spark, namespace)
