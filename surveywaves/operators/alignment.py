"""Align per-wave tables to a common schema and union them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import quoted
from surveywaves.names import WAVE
from surveywaves.operators.layout import Layout


def align_wave(bronze: DataFrame, layout: Layout, wave_label: str) -> DataFrame:
    """Select a wave's Bronze columns under their Silver names, and tag the rows with the wave."""
    wave_index = layout.labels.index(wave_label)
    source_positions = {
        question: positions[wave_index]
        for question, positions in layout.positions.items()
    }
    answer_exprs = [
        f"{'CAST(NULL AS string)' if column_no is None else f'c{column_no}'} AS {quoted(question)}"
        for question, column_no in source_positions.items()
    ]
    return bronze.withColumn(WAVE, F.lit(wave_label)).selectExpr(*answer_exprs, WAVE)


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicate rows. All tables must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)
