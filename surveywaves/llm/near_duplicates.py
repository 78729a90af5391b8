"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets collapse into one node, so exact duplicates add no comparison cost. LSH over the
nodes' SuperMinHash signatures generates candidate clusters, links within each cluster are verified against the full
shingle sets, and union-find builds the connected components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveywaves.llm.arrays import to_list_array, offsets
from surveywaves.llm.frames import (
    DOC_JOIN_KEYS,
    nest_with_doc_keys,
    select_keyed_docs,
    map_texts,
    stored,
)
from surveywaves.llm.minhash import (
    hash_bands,
    choose_band_width,
    shingle_sets,
    signatures,
)
from surveywaves.llm.set_links import (
    TILE_SHINGLES,
    cluster_by_bucket,
    find_verified_links,
    find_connected_components,
)
from surveywaves.operators.joins import join_lookup


def _compute_minhash_bands(
    batch: pa.RecordBatch, shingle_words: int, width: int
) -> pa.RecordBatch:
    sets = shingle_sets(batch["text"], shingle_words)
    n_shingles = np.array([len(shingles) for shingles in sets])
    band_keys = hash_bands(signatures(sets), width)
    columns = {name: batch[name] for name in (*DOC_JOIN_KEYS, "doc_id")}
    columns |= {
        "n_shingles": n_shingles,
        "node": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
    }
    return pa.record_batch(
        {
            **columns,
            "bands": to_list_array(
                np.arange(len(sets) + 1) * band_keys.shape[1], band_keys.ravel()
            ),
        }
    )


def _compute_shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    shingles = np.concatenate(shingle_sets(batch["text"], shingle_words)).view(np.int64)
    sets = to_list_array(offsets(batch["n_shingles"].to_numpy()), shingles)
    return batch.select(["graph", "node", "n_shingles"]).append_column("shingles", sets)


def _min_id_row(*extra_columns: str) -> Column:
    """Build an aggregate that returns the row with the smallest id as the struct `first`. Null ids sort last."""
    return F.min(
        F.struct(
            F.col("doc_id").isNull().alias("nameless"), *DOC_JOIN_KEYS, *extra_columns
        )
    ).alias("first")


def _cluster_documents(
    docs: DataFrame, percent: int, shingle_words: int, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row with its `node`, and every non-empty node with its smallest-id row and its `group`."""
    texts = select_keyed_docs(docs)
    compute_bands = partial(
        _compute_minhash_bands,
        shingle_words=shingle_words,
        width=choose_band_width(percent / 100),
    )
    schema = "doc_key long, text_key int, doc_id long, n_shingles long, node binary, bands array<long>"
    sketches = stored(map_texts(texts, compute_bands, schema), "sketches")
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("node")
        .agg(_min_id_row("doc_id", "n_shingles", "bands"))
    )
    nodes = stored(distinct_sets.select("node", "first.*"), "nodes")

    bucket_members = nodes.select(
        F.lit(0).cast("long").alias("graph"), "node", F.explode("bands").alias("bucket")
    )
    clustered_nodes = nodes.select("node", *DOC_JOIN_KEYS, "n_shingles").join(
        cluster_by_bucket(bucket_members), "node"
    )
    candidates = texts.join(clustered_nodes, DOC_JOIN_KEYS)
    compute_shingles = partial(_compute_shingle_sets, shingle_words=shingle_words)
    sets = map_texts(
        candidates,
        compute_shingles,
        "graph long, node binary, n_shingles long, shingles array<long>",
    )
    links = find_verified_links(
        stored(sets.dropDuplicates(["node"]), "shingle-sets"), percent, tile_shingles
    )

    roots = stored(find_connected_components(links).select("node", "root"), "roots")
    return sketches, nodes.join(roots, "node", "left").withColumn(
        "group", F.coalesce("root", "node")
    )


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the group's smallest id) and a `kept` flag for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `percent` percent. Text is
    ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words yields one shingle; a
    null text or one with no words yields none and is never linked. Duplicate rows get identical results, and a null id
    is the smallest only if its group has no other id. Other columns are ignored, and empty input returns no rows.
    """
    sketches, nodes = _cluster_documents(docs, percent, shingle_words, tile_shingles)
    group_min_ids = nodes.groupBy("group").agg(F.min("doc_id").alias("smallest"))
    node_min_ids = join_lookup(
        nodes.select("node", "group"), group_min_ids, ["group"]
    ).drop("group")
    component_id = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(
        F.col("doc_id")
    )
    is_kept = F.col("doc_id").eqNullSafe(component_id).alias("kept")
    return join_lookup(sketches, node_min_ids, ["node"], "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group: the one with the smallest id, with all its columns."""
    sketches, nodes = _cluster_documents(docs, percent, shingle_words, TILE_SHINGLES)
    representative_keys = (
        nodes.groupBy("group")
        .agg(_min_id_row())
        .select("first.*")
        .select(DOC_JOIN_KEYS)
    )
    keys_to_keep = representative_keys.unionByName(
        sketches.filter("n_shingles = 0").select(DOC_JOIN_KEYS)
    )
    return (
        nest_with_doc_keys(docs)
        .dropDuplicates(DOC_JOIN_KEYS)
        .join(keys_to_keep, DOC_JOIN_KEYS, "left_semi")
        .select("row.*")
    )
