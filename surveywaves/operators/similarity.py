"""Find near-duplicate question keys by Jaccard similarity, with no false negatives."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.text import jaccard, distinct_words
from surveywaves.names import KEY
from surveywaves.operators.joins import join_lookup
from surveywaves.session import materialize

MIN_SIMILARITY_PERCENT = 80
KEYS_PER_TILE = 2**11
COMPARISONS_PER_TASK = 2**26

# A key is "short" if at most this many of its words can be missing from a similar key.
_MAX_DROPPED_WORDS = 2
_MAX_SHORT_SIZE = (100 * (_MAX_DROPPED_WORDS + 1) - 1) // (100 - MIN_SIMILARITY_PERCENT)
_SKETCH_COLUMNS = [f"sketch_{index}" for index in range(8)]


def _max_unshared_words() -> Column:
    return F.floor(F.col("size") * (100 - MIN_SIMILARITY_PERCENT) / 100).cast("int")


def _meets_similarity_threshold(overlap: Column) -> Column:
    return (100 + MIN_SIMILARITY_PERCENT) * overlap >= MIN_SIMILARITY_PERCENT * (
        F.col("size") + F.col("other_size")
    )


def _tokenize_by_frequency(keys: DataFrame) -> DataFrame:
    """Tokenize each key into hashed `words`, sorted rarest first, and count the words unique to that key (`lone`).

    Also returns the word count (`size`), the minimum word hash (`least`) and the hash of the key itself (`lot`).
    """
    word_hashes = F.transform(distinct_words(F.col(KEY)), lambda word: F.xxhash64(word))
    tokens_df = keys.select(
        "id", F.xxhash64(KEY).alias("lot"), F.explode(word_hashes).alias("word")
    )
    words_by_frequency = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    return (
        join_lookup(tokens_df, tokens_df.groupBy("word").count(), ["word"])
        .groupBy("id", "lot")
        .agg(
            words_by_frequency.alias("words"),
            F.count_if(F.col("count") == 1).cast("int").alias("lone"),
            F.count("*").cast("int").alias("size"),
            F.min("word").alias("least"),
        )
    )


def _build_prefix_index(tokenized_df: DataFrame) -> DataFrame:
    """Index a prefix of each key's rarest words, long enough that any two similar keys share an indexed word.

    `left` counts the remaining words, including the entry's own. Words unique to one key cannot match and are skipped.
    """
    entries = tokenized_df.select(
        "*",
        F.posexplode(F.slice("words", 1, _max_unshared_words() + 1)).alias(
            "place", "word"
        ),
    )
    return entries.filter("place >= lone").withColumn(
        "left", F.col("size") - F.col("place")
    )


def _verified(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the (`id`, `other_id`) pairs that meet the threshold, with both keys and their exact `similarity`."""
    words_df = keys.withColumn("words", distinct_words(F.col(KEY)))
    candidates_df = join_lookup(
        pairs.select("id", "other_id").distinct(), words_df, ["id"]
    )
    joined_df = join_lookup(
        candidates_df,
        words_df.toDF("other_id", "similar_key", "other_words"),
        ["other_id"],
    )
    similarity = jaccard(
        F.size(F.array_intersect("words", "other_words")),
        F.size("words"),
        F.size("other_words"),
    )
    scored_df = joined_df.withColumn("similarity", similarity).drop(
        "words", "other_words"
    )
    return scored_df.filter(F.col("similarity") >= MIN_SIMILARITY_PERCENT / 100)


def _pair_with_bucket_leaders(entries: DataFrame) -> DataFrame:
    """Pair each key with the leader of each of its buckets.

    Leaders are sampled by hash, so they most likely come from the bucket's largest cluster. Each indexed word defines
    one bucket, and a second combined with the key's minimum word hash, which separates clusters that share the word.
    """
    members_df = entries.select(
        "id",
        "lot",
        F.explode(F.array("word", F.xxhash64("word", "least"))).alias("bucket"),
    )
    leaders_df = members_df.groupBy("bucket").agg(
        F.min_by("id", F.xxhash64("lot", "bucket")).alias("other_id")
    )
    return join_lookup(members_df, leaders_df, ["bucket"]).filter("id <> other_id")


def _generate_candidate_subsets(tokenized_df: DataFrame) -> DataFrame:
    """Generate a hash for each `subset` of a short key's words that could be its intersection with a similar key."""
    size, position = F.col("size"), F.col("place")
    shared_words = F.slice("words", F.col("lone") + 1, size)
    full_set_hash = F.aggregate(
        shared_words, F.lit(0).cast("bigint"), lambda acc, word: acc.bitwiseXOR(word)
    )
    subsets_df = tokenized_df.filter(
        (size <= _MAX_SHORT_SIZE) & (F.col("lone") <= _max_unshared_words())
    ).withColumns(
        {"subset": full_set_hash, "dropped": F.col("lone"), "place": F.col("lone") - 1}
    )
    for _ in range(_MAX_DROPPED_WORDS):
        # The position after the last word is a sentinel meaning that no more words are dropped.
        start = F.when(
            F.col("dropped") < _max_unshared_words(), F.least(position + 1, size)
        ).otherwise(size)
        hash_without_word = F.col("subset").bitwiseXOR(
            F.coalesce(F.get("words", position), F.lit(0))
        )
        subsets_df = subsets_df.withColumn(
            "place", F.explode(F.sequence(start, size))
        ).withColumns(
            {
                "subset": hash_without_word,
                "dropped": F.col("dropped") + (position < size).cast("int"),
            }
        )
    return subsets_df.select("subset", "id", "size", "dropped", "unmatched")


def _pair_short_keys(tokenized_df: DataFrame) -> DataFrame:
    """Pair short keys by joining on shared word subsets, where at least one of the two is `unmatched`.

    The key with the highest ID represents all keys with the same size and subset. Each key therefore gets only a few
    candidate pairs regardless of cluster size, and these include its best match.
    """
    subsets_df = _generate_candidate_subsets(tokenized_df)
    representatives_df = subsets_df.groupBy(
        "subset", F.col("size").alias("other_size")
    ).agg(
        F.max("id").alias("last"),
        F.max(F.when(F.col("unmatched"), F.col("id"))).alias("last_unmatched"),
    )
    similar_df = join_lookup(subsets_df, representatives_df, ["subset"]).filter(
        _meets_similarity_threshold(F.col("size") - F.col("dropped"))
    )
    candidate_ids = F.array(F.when(F.col("unmatched"), F.col("last")), "last_unmatched")
    return similar_df.select("id", F.explode(candidate_ids).alias("other_id")).filter(
        "id <> other_id"
    )


def _with_bitmap_sketch(entries: DataFrame) -> DataFrame:
    """Replace `words` with a bitmap in which each word sets one bit. It is wide so long keys do not saturate it."""
    segment_index_sql = f"pmod(shiftright(word, 6), {len(_SKETCH_COLUMNS)})"
    segment_exprs = [
        f"aggregate(words, 0L, (bits, word) -> bits | IF({segment_index_sql} = {index}, shiftleft(1L, int(word & 63)), 0L))"
        f" AS {name}"
        for index, name in enumerate(_SKETCH_COLUMNS)
    ]
    return entries.selectExpr("word", "id", "size", "left", *segment_exprs)


def _tiled_join_on_word(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Join probes to index entries on `word`, splitting frequent words into tiles to bound the work per task."""
    word_counts_df = materialize(entries.groupBy("word").count())
    num_comparisons = word_counts_df.agg(F.sum(F.pow("count", 2))).first()[0] or 0
    num_partitions = max(
        math.ceil(num_comparisons / COMPARISONS_PER_TASK),
        entries.sparkSession.sparkContext.defaultParallelism,
    )
    tile_counts_df = word_counts_df.select(
        "word", F.ceil(F.col("count") / KEYS_PER_TILE).alias("tiles")
    )
    join_keys = ["word", "tile", "other_tile"]

    def partition_by_tile(
        df: DataFrame, tile_col: str, other_tile_col: str
    ) -> DataFrame:
        salted_df = join_lookup(df, tile_counts_df, ["word"]).withColumn(
            tile_col, F.pmod(F.xxhash64("id"), F.col("tiles"))
        )
        replicated_df = salted_df.withColumn(
            other_tile_col, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        return replicated_df.drop("tiles").repartition(num_partitions, *join_keys)

    column_aliases = {
        name: f"other_{name}" for name in entries.columns if name not in join_keys
    }
    tiled_entries_df = partition_by_tile(
        entries, "other_tile", "tile"
    ).withColumnsRenamed(column_aliases)
    return partition_by_tile(probes, "tile", "other_tile").join(
        tiled_entries_df, join_keys
    )


def _possible_pairs(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair keys that share an indexed word and are not both short, pruning with positional and bitmap filters."""
    may_match_long = 100 * F.col("left") >= MIN_SIMILARITY_PERCENT * (
        _MAX_SHORT_SIZE + 1
    )
    pairs = _tiled_join_on_word(
        _with_bitmap_sketch(probes.filter(may_match_long)),
        _with_bitmap_sketch(entries.filter(may_match_long)),
    )
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in _SKETCH_COLUMNS
    )
    max_overlap = F.shiftright(
        F.col("size") + F.col("other_size") - hamming_distance, 1
    )
    may_meet_threshold = _meets_similarity_threshold(
        F.least("left", "other_left")
    ) & _meets_similarity_threshold(max_overlap)
    has_long_key = F.greatest("size", "other_size") > _MAX_SHORT_SIZE
    return (
        pairs.filter(may_meet_threshold & has_long_key)
        .filter("id <> other_id")
        .select("id", "other_id")
    )


def find_near_duplicate_keys(columns: DataFrame) -> DataFrame:
    """Match each key to one `similar_key` with a word-level Jaccard `similarity` of at least 80%, if one exists.

    Candidates come from prefix filtering on the rarest words, which has no false negatives (Bayardo et al., 2007).
    The first pass compares each key with only a few bucket leaders, so a large cluster of near-duplicates costs a few
    comparisons per member. For keys that remain unmatched, short pairs are found by joining on shared word subsets,
    however frequent the words are. All keys sharing an indexed word are compared only when a long key is involved.
    """
    distinct_df = columns.select(KEY).filter(F.col(KEY) != "").distinct()
    # Assign IDs in key order, so that breaking similarity ties by ID is equivalent to breaking them by key.
    keys = materialize(
        distinct_df.orderBy(KEY).select(
            F.monotonically_increasing_id().alias("id"), KEY
        )
    )
    tokenized_df = materialize(_tokenize_by_frequency(keys))
    leader_matches_df = materialize(
        _verified(_pair_with_bucket_leaders(_build_prefix_index(tokenized_df)), keys)
    )
    matched_ids_df = leader_matches_df.select(
        F.explode(F.array("id", "other_id")).alias("id"),
        F.lit(False).alias("unmatched"),
    ).distinct()
    flagged_df = materialize(
        join_lookup(tokenized_df, matched_ids_df, ["id"], "left").fillna(
            {"unmatched": True}
        )
    )
    entries = _build_prefix_index(flagged_df)
    probe_matches_df = _verified(
        _pair_short_keys(flagged_df).union(
            _possible_pairs(entries.filter("unmatched"), entries)
        ),
        keys,
    )

    symmetric_pairs = F.stack(F.lit(2), KEY, "similar_key", "similar_key", KEY).alias(
        KEY, "similar_key"
    )
    best_match = F.max(F.struct("similarity", "similar_key")).alias("closest")
    matches_df = leader_matches_df.unionByName(probe_matches_df).select(
        symmetric_pairs, "similarity"
    )
    return (
        matches_df.groupBy(KEY)
        .agg(best_match)
        .select(KEY, "closest.similar_key", "closest.similarity")
    )
