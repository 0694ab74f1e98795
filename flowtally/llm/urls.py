"""URL-based allow/block filtering of pages, in plain Spark SQL.

Explicit rules take precedence. All other URLs are classified by gradient-boosted trees using
lexical features (lengths, depth, digits, entropy, parameters) and target-encoded host suffixes.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    split,
    substring_index,
    translate,
    when,
    xxhash64,
)

from flowtally.llm.boosting import (
    BoostingConfig,
    BoostedTrees,
    bin_features,
    fit_boosted_trees,
)
from flowtally.llm.expressions import let, coalesce_empty
from flowtally.operators.joins import lookup
from flowtally.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords that flag a host as gambling, adult, pharmacy or advertising spam.
ABUSE_WORDS = tuple(
    "ads adult bets casino escort pills poker porn spam viagra warez xxx".split()
)

# Number of trailing host labels in each suffix level.
_SUFFIX_LEVELS = {"top": 1, "site": 2}
# Pseudo-count of wanted URLs used to smooth each suffix's unwanted rate.
_SUFFIX_PRIOR = 20
# Suffix statistics are computed out-of-fold, with folds assigned by host, to avoid target leakage.
_NUM_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        in_domain = concat(lit("."), "host").endswith(f".{self.host}")
        return in_domain & col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """The fitted trees and a lookup table of labelled URL count and unwanted rate per suffix."""

    forest: BoostedTrees
    suffixes: DataFrame


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``; add the longest matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and ends at ``/``, ``?`` or ``#``; only A-Z are lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    Ties in length go to the first rule. Input columns with these four names are overwritten.
    """
    host, path = (
        regexp_extract(coalesce_empty("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    lower_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_first_match(attribute: str) -> Column:
        values = [when(rule.fits(), getattr(rule, attribute)) for rule in sorted_rules]
        return coalesce(*values, lit(None).cast("string"))

    return pages.withColumns({"host": lower_host, "path": path}).withColumns(
        {"rule": get_first_match("name"), "verdict": get_first_match("verdict")}
    )


def generate_seed_labels(
    pages: DataFrame, rules: Sequence[UrlRule], abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Generate weak labels for an unreviewed crawl, returning ``url`` and ``unwanted``.

    A URL is unwanted if its host contains an abuse word, and otherwise wanted if a rule allows it.
    Other URLs are dropped, since a rule may block a whole domain for reasons its URLs do not show.
    """
    is_abusive = col("host").rlike(f"(?<![a-z])(?:{'|'.join(abuse_words)})(?![a-z])")
    verdicts_df = apply_rules(pages.select("url"), rules)
    labelled_df = verdicts_df.filter(is_abusive | (col("verdict") == ALLOW))
    return labelled_df.select("url", is_abusive.alias("unwanted"))


def fit_url_model(
    labelled_df: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Fit the model on ``url`` and the boolean ``unwanted``, skipping rows where either is null."""
    train_df = apply_rules(labelled_df.select("url", "unwanted").dropna(), rules=())
    host_suffixes = array_distinct(array(*map(_host_suffix, _SUFFIX_LEVELS.values())))
    other_folds = array_remove(sequence(lit(0), lit(_NUM_FOLDS - 1)), _host_fold())
    stats_df = (
        train_df.withColumn("suffix", explode(host_suffixes))
        .withColumn("fold", explode(other_folds))
        .groupBy(concat_ws("/", "suffix", "fold").alias("key"))
        .agg(
            count("*").alias("urls"),
            (100 * count_if("unwanted") / (count("*") + _SUFFIX_PRIOR)).alias(
                "percent"
            ),
        )
    )
    suffix_stats = materialize(stats_df, "url-suffixes")
    return UrlModel(
        fit_boosted_trees(
            _with_binned_features(train_df, suffix_stats), "unwanted", config
        ),
        suffix_stats,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    max_risk: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, the ``apply_rules`` columns and the predicted probability ``risk``.

    If no rule matches, a URL is blocked when its risk exceeds ``max_risk``; an untrained model
    allows it. A null URL is treated as empty, duplicate rows are preserved, and input columns
    other than ``page_id`` and ``url`` are ignored.
    """
    verdicts_df = apply_rules(
        pages.select("page_id", coalesce_empty("url").alias("url")), rules
    )
    scored_df = _with_binned_features(verdicts_df, model.suffixes).withColumn(
        "risk", model.forest.probability()
    )
    verdict = coalesce("verdict", when(col("risk") > max_risk, BLOCK).otherwise(ALLOW))
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "risk"
    )


def lexical_features() -> dict[str, Column]:
    """Return feature expressions over ``url``, ``host`` and ``path``.

    Ratios are percentages, and entropies are in tenths of a bit.
    """
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_percent(text: Column) -> Column:
        return 100.0 * count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_labels": count_matches(host, r"[^.]+"),
        "host_hyphens": count_matches(host, "-"),
        "depth": count_matches(path, "[^/]+"),
        "digits": digit_percent(url),
        "host_digits": digit_percent(host),
        "entropy": 10 * let(url, _entropy),
        "host_entropy": 10 * let(host, _entropy),
        "parameters": count_matches(query, "[^&]+"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "extension_length": length(regexp_extract(path, r"\.([A-Za-z0-9]{1,8})\z", 1)),
        "suffix_length": length(_host_suffix(1)),
    }


def _with_binned_features(urls: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    features = list(lexical_features().values())
    joined_df = urls.withColumn("row", xxhash64(*urls.columns))
    for level, num_labels in _SUFFIX_LEVELS.items():
        lookup_df = suffix_stats.toDF(level, f"{level}_urls", f"{level}_percent")
        keyed_df = joined_df.withColumn(
            level, concat_ws("/", _host_suffix(num_labels), _host_fold())
        )
        joined_df = lookup(keyed_df, lookup_df, level, spread_by="row")
        features += [coalesce(stat_col, lit(0)) for stat_col in lookup_df.columns[1:]]
    return joined_df.select(*urls.columns, bin_features(features))


def _host_suffix(labels: int) -> Column:
    return substring_index("host", ".", -labels)


def _host_fold() -> Column:
    return pmod(F.hash("host"), lit(_NUM_FOLDS))


def _entropy(text: Column) -> Column:
    def add_entropy_term(acc: Column, char: Column) -> Column:
        frequency = 1 - length(replace(text, char)) / length(text)
        return acc - let(frequency, lambda p: p * log2(p))

    distinct_chars = array_remove(array_distinct(split(text, "")), "")
    return aggregate(distinct_chars, lit(0.0), add_entropy_term)
