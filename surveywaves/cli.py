"""Run the jobs and queries from a shell or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from surveywaves.jobs.analyses import run_analyses
from surveywaves.jobs.append import append_wave
from surveywaves.jobs.audit import audit_csv, audit_run
from surveywaves.jobs.backfill import backfill_aliases
from surveywaves.jobs.crosswalk import run_crosswalk
from surveywaves.jobs.current import open_current_silver, merge_uploads, upsert_backlog
from surveywaves.jobs.end_to_end import STAGES, run_survey
from surveywaves.jobs.gold import describe_namespace, publish_gold, run_gold
from surveywaves.jobs.refresh import RoleSalaryRefresh
from surveywaves.jobs.silver import run_silver
from surveywaves.jobs.uploads import ingest_uploads
from surveywaves.jobs.validation import validate_gold
from surveywaves.jobs.views import publish_report_views
from surveywaves.labour import questions as q
from surveywaves.plans.index import discover_queries
from surveywaves.session import build_session
from surveywaves.sources import tables
from surveywaves.sources.raw import read_csv_wave
from surveywaves.sources.storage import RUN_SUMMARY, Folders, read_summary
from surveywaves.spec import SurveySpec
from surveywaves.streaming.control import await_queries
from surveywaves.streaming.ingest import SilverIngest, UploadIngest
from surveywaves.streaming.live_tables import (
    LiveAnswerCounts,
    LiveFieldwork,
    LiveSalaries,
)

MAX_DISPLAY_ROWS = 50


def run(
    spark: SparkSession,
    spec: SurveySpec,
    root: str,
    namespace: str,
    start: str = STAGES[0],
) -> None:
    """Run the full pipeline, from CSV ingestion to reports."""
    for name, report_df in run_survey(spark, spec, root, namespace, start).items():
        print(name)
        report_df.show(MAX_DISPLAY_ROWS, truncate=False)


def silver(spark: SparkSession, spec: SurveySpec, root: str) -> None:
    """Build Bronze and Silver from the CSV folders."""
    run_silver(spark, spec, root)
    read_summary(spark, Folders(root).silver_summary).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def gold(spark: SparkSession, spec: SurveySpec, root: str) -> None:
    """Build the Gold tables from the existing Silver table."""
    run_gold(spark, Folders(root).silver, root, spec.bands or q.SALARY_BANDS)
    read_summary(spark, Folders(root).gold_summary).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def publish(spark: SparkSession, root: str, namespace: str) -> None:
    """Register the Gold tables in the catalog and describe them."""
    publish_gold(spark, root, namespace)
    describe_namespace(spark, namespace).show(MAX_DISPLAY_ROWS, truncate=False)


def views(spark: SparkSession, root: str, namespace: str) -> None:
    """Register the Gold tables, create the eight report views over them, and save the view definitions."""
    publish_gold(spark, root, namespace)
    print(
        "\n".join(
            publish_report_views(spark, namespace, Folders(root).report_statements)
        )
    )


def audit(
    spark: SparkSession, spec: SurveySpec, root: str, source: str = "csv"
) -> None:
    """Write the crosswalk and show the questions missing from exactly one wave, which may need an alias."""
    output_path = Folders(root).audit
    result = (
        audit_csv(spark, spec, output_path)
        if source == "csv"
        else audit_run(spark, root, spec.styles, spec.aliases, output_path)
    )
    result.lost_questions.rows.orderBy("ordem").show(MAX_DISPLAY_ROWS, truncate=False)


def analyses(spark: SparkSession, spec: SurveySpec, root: str) -> None:
    """Write the published analyses from the existing Silver and Gold tables."""
    output_path = Folders(root).analyses
    run_analyses(spark, root, list(spec.styles), output_path)
    read_summary(spark, f"{output_path}/{RUN_SUMMARY}").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def backfill(spark: SparkSession, spec: SurveySpec, root: str, namespace: str) -> None:
    """Backfill Silver and Gold from Bronze after the spec's aliases have been corrected."""
    backfill_aliases(
        spark, root, spec.styles, spec.aliases, namespace, spec.bands or q.SALARY_BANDS
    )
    read_summary(spark, Folders(root).gold_summary).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def validate(spark: SparkSession, spec: SurveySpec, root: str) -> None:
    """Reconcile each Gold table against the Bronze row counts and fail on any mismatch."""
    validate_gold(
        spark, root, spec.styles, spec.aliases, spec.bands or q.SALARY_BANDS
    ).rows.show(MAX_DISPLAY_ROWS)


def append(spark: SparkSession, spec: SurveySpec, root: str) -> None:
    """Append the spec's last wave to Silver and show any dropped questions."""
    *previous_waves, latest_wave = spec.waves
    styles = {wave.label: wave.header_style for wave in previous_waves}
    report_df = append_wave(
        spark, read_csv_wave(spark, latest_wave), styles, spec.aliases, root
    )
    report_df.filter("outcome <> 'kept'").show(MAX_DISPLAY_ROWS, truncate=False)


def crosswalk(spark: SparkSession, data: str, root: str) -> None:
    """Build the column crosswalk for an archive of surveys."""
    print(
        f"{run_crosswalk(tables.read_archive(spark, data), root).columns.row_count} columns reconciled"
    )


def uploads(spark: SparkSession, data: str, root: str) -> None:
    """Ingest valid uploaded files and quarantine invalid ones."""
    result = ingest_uploads(
        tables.read_uploads(spark, data), tables.read_layout(spark, data), root
    )
    print(
        f"{result.records.row_count} records loaded, {result.quarantine.row_count} files quarantined"
    )


def upsert(spark: SparkSession, data: str, root: str, batches: int = 1) -> None:
    """Upsert a delivery of responses into the current-state Silver table."""
    upsert_backlog(
        open_current_silver(spark, root), tables.read_survey(spark, data), batches
    )


def merge(spark: SparkSession, data: str, root: str) -> None:
    """Merge uploaded corrections into the current-state Silver table."""
    layout = tables.read_layout(spark, data)
    merge_uploads(
        open_current_silver(spark, root),
        tables.read_uploads(spark, data),
        layout,
        q.TOKEN,
    )


def refresh(spark: SparkSession, data: str, root: str, number: int) -> None:
    """Incrementally refresh the published salary-by-role table with a delivery of responses."""
    delivery_df = tables.read_survey(spark, data).silver([q.ROLE, q.SALARY_BAND])
    RoleSalaryRefresh(spark, root, tables.read_bands(spark, data)).apply(
        number, delivery_df
    )


def stream(
    spark: SparkSession, table: str, data: str, root: str, interval: str | None = None
) -> None:
    """Run a streaming job that updates a table as new input files arrive."""
    survey = tables.stream_survey(spark, data)
    job_factories = {
        "silver": lambda: SilverIngest(survey, root),
        "uploads": lambda: UploadIngest(
            tables.stream_table(spark, data, "csv_uploads"), survey.layout, root
        ),
        "salaries": lambda: LiveSalaries(survey, root, tables.read_bands(spark, data)),
        "work-models": lambda: LiveAnswerCounts(survey, root, q.WORK_MODEL),
        "fieldwork": lambda: LiveFieldwork(survey, root),
    }
    await_queries(job_factories[table]().start(interval))


def query(spark: SparkSession, name: str, data: str, out: str | None = None) -> None:
    """Run a predefined query and either write the result to Parquet or show the first rows."""
    result_df = discover_queries()[name](spark, data)
    if out:
        result_df.write.parquet(out)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)


SURVEY_COMMANDS = (
    run,
    audit,
    silver,
    gold,
    publish,
    views,
    analyses,
    validate,
    append,
    backfill,
)
INPUT_TABLE_COMMANDS = (crosswalk, uploads, upsert, merge, refresh, stream, query)

# Each command parameter after `spark` becomes a CLI option with the same name.
OPTIONS = {
    "spec": {
        "type": lambda path: SurveySpec.from_json(
            Path(path).read_text(encoding="utf-8")
        ),
        "help": "JSON file that lists the waves' folders, the aliases and optionally the bands",
    },
    "root": {"help": "folder of the job's output"},
    "data": {"help": "folder of the input tables"},
    "namespace": {"help": "catalog namespace of the Gold tables"},
    "start": {"choices": STAGES, "help": "stage to start from"},
    "source": {
        "choices": ("csv", "bronze"),
        "help": "read the CSV folders, or the Bronze tables under the root",
    },
    "batches": {"type": int, "help": "number of batches to cut the delivery into"},
    "number": {
        "type": int,
        "help": "number of the delivery, higher than all earlier ones",
    },
    "table": {"choices": ("silver", "uploads", "salaries", "work-models", "fieldwork")},
    "interval": {
        "help": "keep polling, e.g. '1 minute'; by default the job catches up and stops"
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "out": {"help": "new Parquet folder for the result"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="surveywaves", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)
    for command in (*SURVEY_COMMANDS, *INPUT_TABLE_COMMANDS):
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{name}",
                required=required,
                default=argparse.SUPPRESS,
                **OPTIONS[name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command: Callable[..., None] = options.pop("command")
    settings = dict(setting.split("=", 1) for setting in options.pop("conf"))
    command(
        SparkSession.getActiveSession() or build_session(settings=settings), **options
    )
