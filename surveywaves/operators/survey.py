"""Extract answers from raw records whose column positions vary by wave."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import (
    typed_literal,
    index_to_label,
    label_to_index,
    packed,
    quoted,
)
from surveywaves.names import (
    ANSWER,
    CELLS,
    DELIVERY_COLUMNS,
    QUESTION,
    RECEIVED_AT,
    RESPONSE_ID,
    WAVE,
)
from surveywaves.operators.crosswalk import SAFE
from surveywaves.operators.layout import KeyMatch, Layout
from surveywaves.operators.versions import get_latest_records
from surveywaves.spec import Wave

_ABSENT = -1


def cell_sql(column_no: int | str) -> str:
    """Return SQL that reads a cell, or null if it is empty or missing. SQL strings let one call select hundreds."""
    cell = f"get({CELLS}, {column_no})"
    return f"IF(octet_length({cell}) > 0, {cell}, NULL)"


@dataclass(frozen=True)
class Survey:
    """Raw batch or streaming records (a wave label and an array of cells) with their layout.

    Schema alignment is a projection: it covers all waves in one scan, without a shuffle. Answers are never
    trimmed or recoded. Empty cells, missing cells and questions not in the layout are read as null.
    """

    records: DataFrame
    layout: Layout

    @classmethod
    def from_silver(cls, silver_df: DataFrame, labels: Sequence[str]) -> Survey:
        """Create a survey from a stored Silver table. `labels` lists its waves, oldest first.

        `current` requires response IDs and arrival timestamps, which CSV exports do not include.
        """
        metadata_cols = [
            name for name in silver_df.columns if name in (WAVE, *DELIVERY_COLUMNS)
        ]
        questions = tuple(
            name for name in silver_df.columns if name not in metadata_cols
        )
        matches = tuple(
            KeyMatch(name, SAFE, ((position,),) * len(labels))
            for position, name in enumerate(questions)
        )
        waves = tuple(Wave(label, "prefixed", questions) for label in labels)
        layout = Layout(
            waves, {match.key: match.positions for match in matches}, matches
        )
        return cls(
            silver_df.select(*metadata_cols, packed(questions).alias(CELLS)), layout
        )

    @cached_property
    def declared(self) -> DataFrame:
        """The records that belong to a declared wave, with a 0-based `wave_index`."""
        wave, labels = F.col(WAVE), self.layout.labels
        return self.records.filter(wave.isin(labels)).withColumn(
            "wave_index", label_to_index(wave, labels)
        )

    @property
    def undeclared(self) -> DataFrame:
        """The records that cannot be aligned because their wave is null or undeclared."""
        return self.records.filter(
            F.col(WAVE).isNull() | ~F.col(WAVE).isin(self.layout.labels)
        )

    def _positions(self, question: str) -> list[int]:
        positions = self.layout.positions.get(question, [None] * len(self.layout.waves))
        return [_ABSENT if position is None else position for position in positions]

    def _answer_sql(self, question: str) -> str:
        positions = self._positions(question) or [_ABSENT]
        position_sql = f"get(array({', '.join(map(str, positions))}), wave_index)"
        return cell_sql(positions[0] if len(set(positions)) == 1 else position_sql)

    def answer(self, question: str) -> Column:
        """Return the answer to one question, as an expression over `declared`."""
        return F.expr(self._answer_sql(question))

    def column_nos(self, questions: Sequence[str]) -> Column:
        """Return each question's column number in the record's wave, as an array expression over `declared`."""
        positions = [self._positions(question) for question in questions]
        positions_by_wave = [
            [numbers[index] for numbers in positions]
            for index in range(len(self.layout.waves))
        ]
        return F.get(
            typed_literal(positions_by_wave, "array<array<int>>"), "wave_index"
        )

    def header_count(self) -> Column:
        """Return the number of headers in the record's wave, as an expression over `declared`."""
        return F.get(
            typed_literal(
                [len(wave.headers) for wave in self.layout.waves], "array<int>"
            ),
            "wave_index",
        )

    def silver(
        self, questions: Sequence[str] | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return all waves in wide format, one row per record: the `keep` columns, the questions, then the wave."""
        questions = self.layout.questions if questions is None else questions
        answer_exprs = [
            f"{self._answer_sql(question)} AS {quoted(question)}"
            for question in questions
        ]
        return self.declared.selectExpr(*map(quoted, keep), *answer_exprs, WAVE)

    def current(
        self, questions: Sequence[str] | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Like `silver`, but deduplicated to the latest version of each response, with its ID and arrival timestamp."""
        keep = list(dict.fromkeys([RESPONSE_ID, RECEIVED_AT, *keep]))
        return get_latest_records(
            self.silver(questions, keep), [RESPONSE_ID], [RECEIVED_AT]
        )

    def current_values(self, *exprs: Column) -> DataFrame:
        """Like `current`, but for expressions over `declared`. Their results are shuffled instead of the raw cells."""
        return get_latest_records(
            self.declared.select(RESPONSE_ID, RECEIVED_AT, WAVE, *exprs),
            [RESPONSE_ID],
            [RECEIVED_AT],
        )

    def _cells_for(self, questions: Sequence[str]) -> tuple[Column, Column]:
        """Return an array of cells containing the answers to `questions`, and their positions in that array.

        Spark can prune columns of a stored Silver table only if all cells are accessed by constant index. When most
        questions are requested, pruning saves little and selecting cells costs more, so the full array is returned.
        """
        position_sets = [set(self._positions(question)) for question in questions]
        if not 0 < 2 * len(questions) <= len(self.layout.questions) or any(
            len(positions) != 1 for positions in position_sets
        ):
            return F.col(CELLS), self.column_nos(questions)
        return F.array(
            *[F.get(CELLS, position) for (position,) in position_sets]
        ), typed_literal(list(range(len(position_sets))), "array<int>")

    def _melt(
        self, questions: Sequence[str], keep: Sequence[str | Column], with_nulls: bool
    ) -> DataFrame:
        selected_cells, column_nos = self._cells_for(questions)
        projected_df = self.declared.select(
            *keep, "wave_index", selected_cells.alias(CELLS)
        )
        exploded_df = projected_df.select(
            "*", F.posexplode(column_nos).alias("_slot", "_column_no")
        )
        answers_df = exploded_df.withColumn(ANSWER, F.get(CELLS, "_column_no")).drop(
            CELLS, "_column_no"
        )
        return (
            answers_df.withColumn(ANSWER, F.nullif(ANSWER, F.lit("")))
            if with_nulls
            else answers_df.filter(F.col(ANSWER) != "")
        )

    def _named(self, melted_df: DataFrame, questions: Sequence[str]) -> DataFrame:
        wave = index_to_label(F.col("wave_index"), self.layout.labels)
        question = index_to_label(F.col("_slot"), questions)
        return melted_df.select(wave.alias(WAVE), question.alias(QUESTION), "*").drop(
            "wave_index", "_slot"
        )

    def answers(
        self,
        questions: Sequence[str],
        keep: Sequence[str] = (),
        with_nulls: bool = False,
    ) -> DataFrame:
        """Unpivot all waves to long format: the `keep` columns, wave, question and answer."""
        return self._named(self._melt(questions, keep, with_nulls), questions).select(
            *keep, WAVE, QUESTION, ANSWER
        )

    def answer_counts(
        self,
        questions: Sequence[str],
        group_cols: Sequence[Column] = (),
        read_as: Callable[[Column], Column] | None = None,
        with_nulls: bool = False,
    ) -> DataFrame:
        """Count the records (`n`) per wave, question, answer and `group_cols`, for all questions in one scan.

        `read_as` classifies each answer before it is counted, to avoid shuffling free text.
        Waves and questions are grouped by index and mapped to their labels after aggregation.
        """
        melted_df = self._melt(questions, group_cols, with_nulls)
        if read_as:
            melted_df = melted_df.withColumn(ANSWER, read_as(F.col(ANSWER)))
        return self._named(
            melted_df.groupBy(*map(quoted, melted_df.columns)).agg(
                F.count("*").alias("n")
            ),
            questions,
        )
