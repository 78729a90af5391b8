"""Measure questionnaire and answer drift between consecutive waves."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveywaves.functions.numbers import as_number
from surveywaves.functions.text import character_ngrams, jaccard
from surveywaves.names import ANSWER, CODE, KEY, QUESTION, WAVE
from surveywaves.operators.crosswalk import build_keyed_columns
from surveywaves.operators.joins import join_lookup
from surveywaves.operators.layout import Layout
from surveywaves.operators.survey import Survey
from surveywaves.operators.waves import with_previous
from surveywaves.session import create_local_dataframe, materialize


def pair_consecutive_waves(waves: DataFrame) -> DataFrame:
    """Pair each wave that has a predecessor with its `previous_wave_id`.

    To handle skew, waves are sorted within blocks of 1,024 wave numbers and the blocks are sorted separately.
    No task has to sort a whole survey, even one that makes up most of the archive.
    """
    blocked_waves = waves.select(
        "wave_id", "survey_id", "wave_no", F.shiftright("wave_no", 10).alias("block")
    )
    block_keys = ["survey_id", "block"]
    previous_block_last_id = F.lag(F.max_by("wave_id", "wave_no")).over(
        Window.partitionBy("survey_id").orderBy("block")
    )
    blocks = blocked_waves.groupBy(*block_keys).agg(
        previous_block_last_id.alias("before_block")
    )
    lagged = blocked_waves.withColumn(
        "before",
        F.lag("wave_id").over(Window.partitionBy(*block_keys).orderBy("wave_no")),
    )
    previous_wave_id = F.coalesce("before", "before_block").alias("previous_wave_id")
    return (
        lagged.join(blocks, block_keys)
        .select("wave_id", "survey_id", previous_wave_id)
        .dropna()
    )


def _summarise_questionnaires(waves: DataFrame) -> DataFrame:
    """Summarise each wave's keys, codes and positions as string sets, each bounded by its header count.

    Repartitioning before exploding the headers lets both windows and the aggregation share one shuffle.
    """
    columns = build_keyed_columns(waves.repartition("wave_id")).filter(F.col(KEY) != "")
    flagged = columns.withColumns(
        {
            "single_key": F.count("*").over(Window.partitionBy("wave_id", KEY)) == 1,
            "single_code": F.count("*").over(Window.partitionBy("wave_id", CODE)) == 1,
        }
    )

    def collect_if(flag_col: str, *col_names: str) -> Column:
        return F.collect_list(F.when(F.col(flag_col), F.concat_ws("|", *col_names)))

    sets = F.struct(
        F.collect_set(KEY).alias("keys"),
        collect_if("single_key", KEY).alias("single_keys"),
        collect_if("single_key", KEY, "column_no").alias("key_places"),
        collect_if("single_key", KEY, CODE).alias("key_codes"),
        collect_if("single_code", CODE).alias("single_codes"),
        collect_if("single_code", KEY, CODE).alias("code_keys"),
    )
    return flagged.groupBy("wave_id").agg(sets.alias("sets"))


def compute_questionnaire_drift(waves: DataFrame) -> DataFrame:
    """Count the keys that each wave `added`, `removed`, `kept`, `moved` and `recoded`, and its `codes_reused`.

    `moved` and `recoded` count only keys that are unique in both waves; `codes_reused` does the same for codes.
    """
    questionnaires = materialize(_summarise_questionnaires(waves))
    pairs = (
        pair_consecutive_waves(waves)
        .join(questionnaires.toDF("wave_id", "now"), "wave_id", "left")
        .join(
            questionnaires.toDF("previous_wave_id", "before"),
            "previous_wave_id",
            "left",
        )
    )

    def size_or_zero(elements: Column) -> Column:
        return F.coalesce(F.array_size(elements), F.lit(0))

    def intersection_size(field: str) -> Column:
        return size_or_zero(F.array_intersect(f"now.{field}", f"before.{field}"))

    return pairs.select(
        "wave_id",
        "survey_id",
        "previous_wave_id",
        (size_or_zero(F.col("now.keys")) - intersection_size("keys")).alias("added"),
        (size_or_zero(F.col("before.keys")) - intersection_size("keys")).alias(
            "removed"
        ),
        intersection_size("keys").alias("kept"),
        (intersection_size("single_keys") - intersection_size("key_places")).alias(
            "moved"
        ),
        (intersection_size("single_keys") - intersection_size("key_codes")).alias(
            "recoded"
        ),
        (intersection_size("single_codes") - intersection_size("code_keys")).alias(
            "codes_reused"
        ),
    )


def _value_counts(survey: Survey, questions: Sequence[str]) -> DataFrame:
    """Count numeric answers by `number`, so that `1` equals `1.0`, and all other answers by `label`."""
    number = as_number(F.col(ANSWER))
    return materialize(
        survey.answer_counts(questions)
        .groupBy(
            QUESTION,
            WAVE,
            number.alias("number"),
            F.when(number.isNull(), F.col(ANSWER)).alias("label"),
        )
        .agg(F.sum("n").alias("n"))
    )


def compute_answer_drift(survey: Survey, questions: Sequence[str]) -> DataFrame:
    """Compute the total variation `distance` between each question's answer distributions in consecutive waves.

    The distance is the total gain in share across answers whose share increased. This form needs only
    sums of counts and is exactly 0 or 1 at the extremes.
    """
    wave_labels = survey.layout.labels
    value_counts = _value_counts(survey, questions)
    totals = value_counts.groupBy(QUESTION, WAVE).agg(F.sum("n").alias("answers"))
    totals = with_previous(totals, "answers", [QUESTION], wave_labels).dropna()
    paired = with_previous(
        value_counts, "n", [QUESTION, "number", "label"], wave_labels
    ).fillna({"previous_n": 0})
    share_increased = F.col("n") / F.col("answers") > F.col("previous_n") / F.col(
        "previous_answers"
    )

    def sum_increasing_shares(count_col: str, total_col: str) -> Column:
        return F.sum(F.when(share_increased, F.col(count_col)).otherwise(0)) / F.col(
            total_col
        )

    distance = sum_increasing_shares("n", "answers") - sum_increasing_shares(
        "previous_n", "previous_answers"
    )
    return (
        join_lookup(paired, totals, [QUESTION, WAVE])
        .groupBy(*totals.columns)
        .agg(distance.alias("distance"))
    )


def _iter_changed_keys(layout: Layout) -> Iterator[tuple[str, str, str, bool]]:
    """Yield (key, wave with the key, later wave, is added) for each key added or dropped between consecutive waves."""
    for match in layout.matches:
        for (earlier, in_earlier), (later, in_later) in pairwise(
            zip(layout.labels, map(bool, match.column_nos))
        ):
            if in_earlier != in_later:
                yield match.key, later if in_later else earlier, later, in_later


def match_successors_by_answers(
    survey: Survey, min_overlap: float = 0.5, min_key_similarity: float = 0.5
) -> DataFrame:
    """Pair a wave's dropped and added questions when they are mutual best matches by answer distribution.

    This detects a reworded header even if it shares no words with the old one. `overlap` is the share of answers
    common to both distributions. Boolean options all have similar distributions, so their keys must also have a
    trigram Jaccard similarity of at least `min_key_similarity`. Only counts for the changed columns are compared.
    """
    layout = survey.layout.of_incomplete_keys()
    schema = f"{QUESTION} string, {WAVE} string, later_wave string, is_added boolean"
    changes = create_local_dataframe(
        survey.records.sparkSession, _iter_changed_keys(layout), schema
    )
    value_counts = _value_counts(Survey(survey.records, layout), layout.questions)
    flag_count = F.sum(F.when(F.col("number").isin(0, 1), F.col("n")).otherwise(0))
    totals = value_counts.groupBy(QUESTION, WAVE).agg(
        F.sum("n").alias("total"), (2 * flag_count > F.sum("n")).alias("is_flag")
    )
    shares = join_lookup(
        value_counts, totals.join(changes, [QUESTION, WAVE]), [QUESTION, WAVE]
    ).select(
        QUESTION,
        "is_added",
        F.struct("later_wave", "is_flag", "number", "label"),
        F.col("n") / F.col("total"),
    )
    dropped = (
        shares.filter("NOT is_added")
        .drop("is_added")
        .toDF("dropped_key", "value", "old_share")
    )
    added = (
        shares.filter("is_added")
        .drop("is_added")
        .toDF("added_key", "value", "new_share")
    )

    old_ngrams, new_ngrams = (
        character_ngrams(F.col(key), 3) for key in ("dropped_key", "added_key")
    )
    key_similarity = jaccard(
        F.size(F.array_intersect(old_ngrams, new_ngrams)),
        F.size(old_ngrams),
        F.size(new_ngrams),
    )
    overlap = F.round(F.sum(F.least("old_share", "new_share")), 6)
    scored_pairs = (
        dropped.join(added, "value")
        .filter(~F.col("value.is_flag") | (key_similarity >= min_key_similarity))
        .groupBy(F.col("value.later_wave").alias(WAVE), "dropped_key", "added_key")
        .agg(F.count("*").alias("shared_answers"), overlap.alias("overlap"))
        .filter(F.col("overlap") >= min_overlap)
    )

    def is_best_match(key_col: str, candidate_col: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(WAVE, key_col).orderBy(
                    F.desc("overlap"), candidate_col
                )
            )
            == 1
        )

    is_mutual_best = is_best_match("dropped_key", "added_key") & is_best_match(
        "added_key", "dropped_key"
    )
    return (
        scored_pairs.withColumn("mutual", is_mutual_best)
        .filter("mutual")
        .drop("mutual")
    )
