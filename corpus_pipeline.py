"""Tokenize the `documents` table for training: filter, deduplicate, decontaminate, redact and encode."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from surveywaves.llm import stages
from surveywaves.session import build_session
from surveywaves.sources.filesystem import list_matching_names

STAGES = [
    ("quality_classifier", stages.filter_quality),
    ("minhash_near_dedup", stages.deduplicate),
    ("benchmark_decontamination", stages.decontaminate),
    ("secret_scan", stages.redact_secrets),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the tables in `sf_dir` and return `doc_id`, `n_tokens` and `ids` for the retained documents."""
    return stages.run_stages(spark, sf_dir, STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="new Parquet folder for the tokens"
    )
    parser.add_argument(
        "--work",
        help="shared folder for the stages' results; name it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if list_matching_names(spark, args.out):
        parser.error(f"{args.out} exists already")
    stages.run_stages(spark, args.data, STAGES, args.work).write.parquet(
        args.out, compression="zstd"
    )


if __name__ == "__main__":
    main()
