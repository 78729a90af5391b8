"""Pack many short string columns into one, since Spark uses at least 16 bytes per value in a sort or shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import column, packed, quoted

_SEPARATOR = "\x1f"
_VALUES = "_values"
_JOINED = "_joined"
_VERBATIM = "_verbatim"


def pack_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pack string columns into one delimited string, falling back to an array for rows that would not round-trip."""
    other_cols = [column(name) for name in df.columns if name not in names]
    values = F.col(_VALUES)
    # A lambda excludes this projection from whole-stage codegen, which would generate a method too large to compile.
    always_true = F.forall(F.array(F.lit(True)), lambda value: value)
    array_df = df.select(*other_cols, F.when(always_true, packed(names)).alias(_VALUES))
    all_text = F.concat_ws(" ", values)
    has_empty = F.array_contains(values, "").eqNullSafe(True)
    can_round_trip = (
        F.is_valid_utf8(all_text) & ~all_text.contains(_SEPARATOR) & ~has_empty
    )
    packed_df = array_df.withColumn(
        _JOINED,
        F.when(can_round_trip, F.array_join(values, _SEPARATOR, null_replacement="")),
    )
    return packed_df.select(
        *other_cols, _JOINED, F.when(F.col(_JOINED).isNull(), values).alias(_VERBATIM)
    )


def unpack_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Restore the columns packed by `pack_columns`, placing them after the other columns."""
    other_cols = [
        quoted(name) for name in df.columns if name not in (_JOINED, _VERBATIM)
    ]
    split_values = F.transform(
        F.split(_JOINED, _SEPARATOR), lambda value: F.when(value != "", value)
    )
    array_df = df.select(
        *other_cols, F.coalesce(_VERBATIM, split_values).alias(_VALUES)
    )
    return array_df.selectExpr(
        *other_cols,
        *[f"get({_VALUES}, {i}) AS {quoted(name)}" for i, name in enumerate(names)],
    )
