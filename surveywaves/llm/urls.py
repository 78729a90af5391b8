"""Allow or block URLs using explicit rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveywaves.llm.frames import stored, sample_training_rows

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 200_000

# Hostname keywords that indicate advertising, adult, gambling, drug, spam and piracy sites.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)

# Pseudocount that smooths each suffix's block rate towards the overall rate.
_PRIOR_URLS = 20
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def _parse_urls(urls: DataFrame, *extra_cols: Column | str) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    suffix = F.substring_index(host, ".", -1)
    return urls.select(
        *extra_cols,
        url.alias("url"),
        host.alias("host"),
        path.alias("path"),
        suffix.alias("suffix"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule. Block rules win ties."""
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name string, verdict string>")
    )


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character."""

    def char_probability(character: Column) -> Column:
        return 1 - F.length(F.replace(text, character)) / F.length(text)

    probabilities = F.transform(
        F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0)),
        char_probability,
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def _lexical_features() -> dict[str, Column]:
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": F.try_divide(count_matches(url, "[0-9]"), F.length(url)),
        "host_digit_ratio": F.try_divide(count_matches(host, "[0-9]"), F.length(host)),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "n_parameters": count_matches(query, "[^&;]+"),
        "n_escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "suffix_length": F.length("suffix"),
        "extension_length": F.length(F.regexp_extract(path, r"\.(\w{1,8})$", 1)),
    }


def _with_features(
    parsed: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    suffix_features = [
        F.col("suffix_share"),
        F.coalesce("suffix_block_rate", F.lit(block_rate)),
    ]
    features = [
        F.coalesce(feature.cast("double"), F.lit(0.0))
        for feature in (*_lexical_features().values(), *suffix_features)
    ]
    return parsed.join(suffix_stats, "suffix", "left").withColumn(
        "features", array_to_vector(F.array(*features))
    )


@dataclass(frozen=True)
class UrlModel:
    """A GBT model and its training suffix statistics. `trees` is None if training had fewer than two classes."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float

    def score(self, parsed: DataFrame) -> DataFrame:
        if self.trees is None:
            return parsed.withColumn("block_probability", F.lit(self.block_rate))
        scored = self.trees.transform(
            _with_features(parsed, self.suffixes, self.block_rate)
        )
        return scored.withColumn("block_probability", vector_to_array("probability")[1])


def assign_seed_labels(
    urls: DataFrame,
    rules: Sequence[UrlRule],
    host_words: Sequence[str] = UNWANTED_HOST_WORDS,
) -> DataFrame:
    """Return `url` and `blocked` for URLs that can be labelled with high confidence, dropping the rest.

    A URL is blocked if its host has one of `host_words`, and otherwise allowed if its longest matching rule allows it.
    Block rules produce no labels, since they may block a section of a site for reasons not visible in its URLs.
    """
    has_unwanted_word = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(host_words)).cast("array<string>")
    )
    is_allowed = _longest_matching_rule(rules)["verdict"] == ALLOW
    return (
        _parse_urls(urls)
        .filter(has_unwanted_word | is_allowed)
        .select("url", has_unwanted_word.alias("blocked"))
    )


def train_url_model(
    labelled: DataFrame,
    n_trees: int = 12,
    max_depth: int = 4,
    max_training_urls: int = MAX_TRAINING_URLS,
) -> UrlModel:
    """Train a classifier on `url` and the boolean label `blocked`, skipping rows whose label is null.

    Suffix statistics cover all labelled rows. The trees are fitted on at most about `max_training_urls` distinct rows.
    """
    parsed = _parse_urls(
        labelled.filter(F.col("blocked").isNotNull()),
        F.col("blocked").cast("double").alias("label"),
    )
    n_urls, block_rate = parsed.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()
    smoothed_rate = (F.sum("label") + _PRIOR_URLS * block_rate) / (
        F.count("*") + _PRIOR_URLS
    )
    aggregations = [
        (F.count("*") / max(n_urls, 1)).alias("suffix_share"),
        smoothed_rate.alias("suffix_block_rate"),
    ]
    suffix_stats = stored(parsed.groupBy("suffix").agg(*aggregations), "url-suffixes")
    sample = _with_features(
        sample_training_rows(parsed, ["url", "label"], max_training_urls),
        suffix_stats,
        block_rate,
    )
    training = stored(sample.select("features", "label"), "url-training")
    if training.select("label").distinct().count() < 2:
        return UrlModel(None, suffix_stats, block_rate)
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, minInfoGain=1e-6, seed=0
    )
    return UrlModel(classifier.fit(training), suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and the model's `block_probability` for each input row.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased; the path continues up to `?` or `#`.
    A null URL or one without `://` has an empty host and path and is classified by the model. `rule` is the host and
    path of the longest matching rule (block rules win ties), or null if none matches. Duplicate rows get identical
    results. Other columns are ignored, and empty input produces empty output.
    """
    scored = model.score(_parse_urls(pages, "page_id")).withColumn(
        "best", _longest_matching_rule(rules)
    )
    predicted = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("best.verdict", predicted).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("best.name").alias("rule"),
        verdict,
        "block_probability",
    )
