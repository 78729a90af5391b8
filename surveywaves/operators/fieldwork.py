"""Fieldwork metrics derived from invitation links and submission timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveywaves.functions.columns import (
    column,
    typed_literal,
    index_to_label,
    label_to_index,
)
from surveywaves.functions.times import (
    SECONDS_PER_DAY,
    gap_exceeds,
    time_bucket,
    utc_date,
)
from surveywaves.names import (
    CELLS,
    HEADER,
    INVITE_ID,
    RECEIVED_AT,
    RESPONSE_ID,
    SUBMITTED_AT,
    WAVE,
)
from surveywaves.operators.counts import answered, counts
from surveywaves.operators.survey import Survey

_LINK_KEYS = (WAVE, INVITE_ID)
_SLOTS_PER_BLOCK = 10_000


def _merge_adjacent_runs(
    runs: DataFrame, scope: Column, max_gap_seconds: int
) -> DataFrame:
    """Merge consecutive runs with the same link and scope that are at most `max_gap_seconds` apart."""
    window = Window.partitionBy(*_LINK_KEYS, "scope").orderBy("started_at")
    is_new_run = gap_exceeds(
        F.lag("ended_at").over(window), F.col("started_at"), max_gap_seconds
    )
    return (
        runs.withColumn("scope", scope)
        .withColumn("starts_anew", is_new_run)
        .withColumn("run_no", F.count_if("starts_anew").over(window))
        .groupBy(*_LINK_KEYS, "scope", "run_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("response_count").alias("response_count"),
            F.min("first_response_id").alias("first_response_id"),
        )
        .drop("scope", "run_no")
    )


def detect_bursts(
    responses: DataFrame, max_gap_seconds: int = 60, min_responses: int = 3
) -> DataFrame:
    """Sessionize responses by wave and link, returning the runs with at least `min_responses` responses.

    A gap longer than `max_gap_seconds` starts a new run. A public link can be a hot key covering much
    of a wave, so its rows are never sorted in one task. They are pre-aggregated into time slots of
    `max_gap_seconds`, and the slots are merged within time blocks. Only runs at a block boundary
    (at most two per block) are then merged across blocks.
    """
    slots = (
        answered(responses, INVITE_ID, SUBMITTED_AT)
        .groupBy(
            *_LINK_KEYS, time_bucket(F.col(SUBMITTED_AT), max_gap_seconds).alias("slot")
        )
        .agg(
            F.min(SUBMITTED_AT).alias("started_at"),
            F.max(SUBMITTED_AT).alias("ended_at"),
            F.count("*").alias("response_count"),
            F.min(RESPONSE_ID).alias("first_response_id"),
        )
    )
    runs = _merge_adjacent_runs(
        slots,
        time_bucket(F.col("started_at"), max_gap_seconds * _SLOTS_PER_BLOCK),
        max_gap_seconds,
    )

    def slot_in_block(timestamp_col: str) -> Column:
        return F.pmod(
            time_bucket(F.col(timestamp_col), max_gap_seconds), F.lit(_SLOTS_PER_BLOCK)
        )

    at_boundary = (slot_in_block("started_at") == 0) | (
        slot_in_block("ended_at") == _SLOTS_PER_BLOCK - 1
    )
    is_burst = F.col("response_count") >= min_responses
    merge_scope = F.when(~at_boundary, F.col("started_at"))
    return _merge_adjacent_runs(
        runs.filter(at_boundary | is_burst), merge_scope, max_gap_seconds
    ).filter(is_burst)


def count_panel_transitions(survey: Survey, question: str, breakdown: str) -> DataFrame:
    """Count transitions in the answer to `question` between consecutive waves for the same personal link.

    A link is personal if it has at most one current response per wave. Partial aggregation reduces each
    link to one answer per wave before the shuffle, so public links do not cause skew.
    """
    wave_labels = survey.layout.labels
    responses = answered(
        survey.current([breakdown, question], keep=[INVITE_ID]), INVITE_ID
    )
    wave_filters = [
        label_to_index(F.col(WAVE), wave_labels) == index
        for index in range(max(len(wave_labels), 1))
    ]
    visit = F.struct(
        column(breakdown).alias("breakdown"), column(question).alias("answer")
    )
    links = responses.groupBy(INVITE_ID).agg(
        F.array_max(F.array(*[F.count_if(in_wave) for in_wave in wave_filters])).alias(
            "most_uses"
        ),
        F.array(*[F.max(F.when(in_wave, visit)) for in_wave in wave_filters]).alias(
            "visits"
        ),
    )
    next_visit = F.get("visits", F.col("index") + 1)
    transitions = (
        links.filter(F.col("most_uses") == 1)
        .select("visits", F.posexplode("visits").alias("index", "visit"))
        .filter(F.col("visit").isNotNull() & (F.col("index") < len(wave_labels) - 1))
        .select(
            index_to_label(F.col("index"), wave_labels).alias(WAVE),
            F.col("visit.breakdown").alias(breakdown),
            F.col("visit.answer").alias(f"from_{question}"),
            next_visit.isNotNull().alias("returned"),
            next_visit["answer"].alias(f"to_{question}"),
        )
    )
    return counts(transitions, transitions.columns)


def count_break_offs(survey: Survey) -> DataFrame:
    """For each break-off column, count the current responses that `reached` it and that `stopped` just before it."""
    responses = survey.current_values(
        F.col("wave_index"),
        F.least(F.size(CELLS), survey.header_count()).alias("column_no"),
    )
    headers = typed_literal(
        [wave.headers for wave in survey.layout.waves], "array<array<string>>"
    )
    descending_window = Window.partitionBy("wave_index").orderBy(F.desc("column_no"))
    stop_counts = counts(responses, [WAVE, "wave_index", "column_no"]).select(
        WAVE,
        "column_no",
        F.get(F.get(headers, "wave_index"), "column_no").alias(HEADER),
        F.sum("n").over(descending_window).alias("reached"),
        F.col("n").alias("stopped"),
    )
    return answered(stop_counts, HEADER).withColumn(
        "stop_rate", F.col("stopped") / F.col("reached")
    )


def deliveries(survey: Survey, late_after_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Return each record's UTC submission date, with flags for `late` arrival and fewer cells than headers (`short`)."""
    is_late = gap_exceeds(F.col(SUBMITTED_AT), F.col(RECEIVED_AT), late_after_seconds)
    return survey.declared.select(
        RESPONSE_ID,
        RECEIVED_AT,
        WAVE,
        utc_date(F.col(SUBMITTED_AT)).alias("submitted_on"),
        F.coalesce(is_late, F.lit(False)).alias("late"),
        (F.size(CELLS) < survey.header_count()).alias("short"),
    )
