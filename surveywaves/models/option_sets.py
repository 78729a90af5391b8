"""Mine frequent itemsets from the options that respondents select."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import islice
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from surveywaves.functions.columns import typed_literal, index_to_label
from surveywaves.names import RESPONSE_ID
from surveywaves.operators.adoption import find_flag_questions, encode_selected_options
from surveywaves.operators.survey import Survey
from surveywaves.session import materialize, shipped

RESPONSES_PER_BLOCK = 2**17
SETS_PER_CHUNK = 2**14

_BLOCK_SCHEMA = pa.schema(
    {
        "responses": pa.int64(),
        "ticks": pa.list_(pa.int64()),
        "bitmaps": pa.list_(pa.binary()),
    }
)
_COUNTS_SCHEMA = pa.schema({"items": pa.list_(pa.int32()), "n": pa.int64()})


@shipped
def _encode_bitmaps(block: pa.Table) -> pa.Table:
    """Return each option's selection count and a bitmap with one bit per response in the block."""
    digits = np.frombuffer("".join(block["ticks"].to_pylist()).encode(), np.uint8)
    selected = digits.reshape(len(block), -1).T == ord("1")
    bitmaps = [np.packbits(option).tobytes() for option in selected]
    return pa.table(
        [[len(block)], [selected.sum(axis=1).tolist()], [bitmaps]], schema=_BLOCK_SCHEMA
    )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, list[int]]]:
    for batch in batches:
        for i in range(len(batch)):
            (block,) = batch.slice(i, 1).to_pylist()
            yield block, [
                int.from_bytes(bitmap, "little") for bitmap in block["bitmaps"]
            ]


def _mine_block_itemsets(
    bitmaps: list[int], first_options: list[int], min_count: int
) -> Iterator[tuple[tuple, int]]:
    options = list(enumerate(bitmaps))
    stack = [
        ((option,), bitmaps[option], options[option + 1 :]) for option in first_options
    ]
    while stack:
        prefix, prefix_bitmap, tail = stack.pop()
        extensions = [
            (option, intersection)
            for option, bitmap in tail
            if (intersection := prefix_bitmap & bitmap).bit_count() >= min_count
        ]
        for i, (option, intersection) in enumerate(extensions):
            yield (*prefix, option), intersection.bit_count()
            stack.append(((*prefix, option), intersection, extensions[i + 1 :]))


@shipped
def _generate_local_candidates(
    batches: Iterator[pa.RecordBatch], min_share: Fraction
) -> Iterator[pa.RecordBatch]:
    for block, bitmaps in _decode_blocks(batches):
        itemsets = _mine_block_itemsets(
            bitmaps,
            block["first_options"],
            max(math.ceil(min_share * block["responses"]), 1),
        )
        while chunk := list(islice(itemsets, SETS_PER_CHUNK)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=_COUNTS_SCHEMA)


@shipped
def _count_local_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, bitmaps in _decode_blocks(batches):
        counts = [
            reduce(and_, [bitmaps[option] for option in items]).bit_count()
            for items in block["sets"]
        ]
        yield pa.record_batch([block["sets"], counts], schema=_COUNTS_SCHEMA)


def _build_blocks(responses: DataFrame) -> DataFrame:
    """Hash-partition the responses into blocks, so that all blocks have roughly the same frequent itemsets."""
    block_count = max(math.ceil(responses.count() / RESPONSES_PER_BLOCK), 1)
    bucketed = responses.select(
        F.pmod(F.xxhash64(RESPONSE_ID), F.lit(block_count)).alias("block"), "ticks"
    )
    return (
        bucketed.repartition(block_count, "block")
        .groupBy("block")
        .applyInArrow(_encode_bitmaps, from_arrow_schema(_BLOCK_SCHEMA))
    )


def _find_candidate_itemsets(
    blocks: DataFrame, block_count: int, option_count: int, min_share: Fraction
) -> DataFrame:
    """Return itemsets frequent in any block, with the number of such `blocks` and their support count `n` in them."""
    split_count = math.ceil(
        blocks.sparkSession.sparkContext.defaultParallelism / block_count
    )
    first_options = typed_literal(
        [list(range(i, option_count, split_count)) for i in range(split_count)],
        "array<array<int>>",
    )
    splits = blocks.withColumn("first_options", F.explode(first_options)).repartition(
        block_count * split_count
    )
    candidates = splits.mapInArrow(
        partial(_generate_local_candidates, min_share=min_share),
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    return candidates.groupBy("items").agg(
        F.sum("n").alias("n"), F.count("*").alias("blocks")
    )


def _count_global_support(itemsets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count the support of each itemset across all blocks."""
    chunk_count = max(math.ceil(itemsets.count() / SETS_PER_CHUNK), 1)
    chunks = itemsets.groupBy(F.pmod(F.hash("items"), F.lit(chunk_count))).agg(
        F.collect_list("items").alias("sets")
    )
    joined = blocks.select("bitmaps").crossJoin(
        chunks.select("sets").hint("shuffle_replicate_nl")
    )
    return (
        joined.mapInArrow(_count_local_support, from_arrow_schema(_COUNTS_SCHEMA))
        .groupBy("items")
        .agg(F.sum("n").alias("n"))
    )


def find_frequent_itemsets(
    survey: Survey, min_share: Fraction = Fraction(5, 100)
) -> DataFrame:
    """Return every set of two or more options selected in at least `min_share` of the current responses.

    `lift` is the itemset's support divided by its expected support under independence. This uses the SON algorithm
    (Savasere et al., 1995): a globally frequent itemset must be frequent in at least one block. Blocks of bounded size
    are mined independently, and itemsets frequent in only some blocks are recounted. Only one count per option is
    collected to the driver.
    """
    flags = find_flag_questions(survey)
    blocks = materialize(_build_blocks(encode_selected_options(survey, flags)))
    block_count, total = (
        value or 1 for value in blocks.agg(F.count("*"), F.sum("responses")).first()
    )
    candidates = materialize(
        _find_candidate_itemsets(blocks, block_count, len(flags), min_share)
    )
    in_all_blocks = F.col("blocks") == block_count
    recounted = _count_global_support(candidates.where(~in_all_blocks), blocks).where(
        F.col("n") >= math.ceil(min_share * total)
    )
    frequent_itemsets = (
        candidates.where(in_all_blocks).drop("blocks").unionByName(recounted)
    )

    option_counts = dict(
        blocks.select(F.posexplode("ticks").alias("option", "n"))
        .groupBy("option")
        .sum("n")
        .collect()
    )
    option_support = typed_literal(
        [option_counts.get(option, 0) / total for option in range(len(flags))],
        "array<double>",
    )
    expected_support = F.aggregate(
        "items", F.lit(1.0), lambda acc, option: acc * option_support[option]
    )
    return frequent_itemsets.select(
        F.array_join(
            F.transform("items", lambda option: index_to_label(option, flags)), ","
        ).alias("option_set"),
        F.size("items").alias("set_size"),
        "n",
        (F.col("n") / total / expected_support).alias("lift"),
    )
