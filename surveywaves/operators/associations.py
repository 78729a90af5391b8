"""Measure pairwise association between closed-ended questions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveywaves.functions.columns import index_to_label
from surveywaves.functions.numbers import as_number
from surveywaves.names import CELLS, QUESTION
from surveywaves.operators.joins import join_lookup
from surveywaves.operators.survey import Survey
from surveywaves.session import materialize, shipped

_NO_ANSWER = 0
_ROUNDING_TOLERANCE = 1e-6


def _hash_answer(column_no: Column) -> Column:
    """Hash numeric answers by value, so that `1` equals `1.0`, and other answers by their text."""
    answer = F.get(CELLS, column_no)
    number = as_number(answer)
    return F.when(
        answer != "", F.xxhash64(number, F.when(number.isNull(), answer))
    ).otherwise(_NO_ANSWER)


def _collect_closed_question_labels(
    responses: DataFrame, max_labels: int
) -> dict[int, list[int]]:
    """Collect the sorted answer hashes of each question with at most `max_labels` distinct answers."""
    answers = responses.select(F.posexplode("form").alias("question", "label"))
    labels = answers.filter(F.col("label") != _NO_ANSWER).distinct()
    closed_questions = (
        labels.groupBy("question").count().filter(F.col("count") <= max_labels)
    )
    label_lists = (
        join_lookup(labels, closed_questions, ["question"], "left_semi")
        .groupBy("question")
        .agg(F.collect_list("label"))
    )
    return {
        question: sorted(hashes) for question, hashes in sorted(label_lists.collect())
    }


@shipped
def _build_contingency_tables(
    labels: Mapping[int, list[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute contingency counts for all question pairs per batch, without exploding rows into pairs.

    Labels are indexed consecutively across questions, and each question's first index represents a missing answer.
    """
    widths = np.array([len(hashes) + 1 for hashes in labels.values()])
    offsets = np.cumsum(widths) - widths
    questions = np.repeat(list(labels), widths)
    for batch in batches:
        answers = batch["form"].flatten().to_numpy().reshape(len(batch), -1).T
        local_codes = [
            (np.searchsorted(hashes, answers[i]) + 1) * (answers[i] != _NO_ANSWER)
            for i, hashes in labels.items()
        ]
        global_codes = np.array(local_codes) + offsets[:, None]
        for index, (offset, width) in enumerate(zip(offsets[:-1], widths)):
            cells = (
                local_codes[index] * len(questions) + global_codes[index + 1 :]
            ).ravel()
            table = np.bincount(cells, minlength=width * len(questions)).reshape(
                width, -1
            )
            table[0] = table[:, offsets] = 0
            rows, columns = np.nonzero(table)
            pairs = {
                "a": questions[offset + rows],
                "b": questions[columns],
                "label_a": rows,
                "label_b": columns,
            }
            yield pa.record_batch({**pairs, "n": table[rows, columns]})


def compute_associations(
    survey: Survey, max_labels: int = 100, min_responses: int = 30
) -> DataFrame:
    """Compute Cramer's V over current responses for each pair of questions with at most `max_labels` labels each.

    `n` counts responses that answer both, and `labels_a` and `labels_b` count their distinct answers. V ranges from 0
    (independent) to 1, and is null if either question has only one distinct answer.
    """
    questions = sorted(survey.layout.questions)
    answer_hashes = F.transform(survey.column_nos(questions), _hash_answer).alias(
        "form"
    )
    responses = materialize(survey.current_values(answer_hashes).select("form"))
    labels = _collect_closed_question_labels(responses, max_labels)
    schema = "a long, b long, label_a long, label_b long, n long"
    cells = responses.mapInArrow(
        partial(_build_contingency_tables, labels), schema
    ).filter(F.lit(len(labels) > 1))

    def compute_marginal(label_col: str) -> Column:
        return F.sum("n").over(Window.partitionBy("a", "b", label_col))

    tables = (
        cells.groupBy("a", "b", "label_a", "label_b")
        .agg(F.sum("n").alias("n"))
        .repartition("a", "b")
    )
    terms = tables.withColumn(
        "term",
        F.col("n")
        / compute_marginal("label_a")
        * F.col("n")
        / compute_marginal("label_b"),
    )
    pairs = terms.groupBy("a", "b").agg(
        F.sum("n").alias("n"),
        *[
            F.size(F.collect_set(f"label_{side}")).alias(f"labels_{side}")
            for side in "ab"
        ],
        F.greatest(F.sum("term") - 1, F.lit(0.0)).alias("chi_square_per_response"),
    )
    cramers_v = F.sqrt(
        F.try_divide("chi_square_per_response", F.least("labels_a", "labels_b") - 1)
    )
    return pairs.filter(F.col("n") >= min_responses).select(
        *[
            index_to_label(F.col(side).cast("int"), questions).alias(
                f"{QUESTION}_{side}"
            )
            for side in "ab"
        ],
        "n",
        "labels_a",
        "labels_b",
        F.when(cramers_v < _ROUNDING_TOLERANCE, 0.0)
        .otherwise(cramers_v)
        .alias("cramers_v"),
    )
