"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams of host and path.

Implemented entirely with DataFrame operations. Classification requires no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.frames import let, stage
from cartsignal.sources.frames import array_literal

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic model whose log odds of blocking are ``intercept`` plus the weight of each n-gram's hash bucket."""

    intercept: float
    weights: Sequence[float] = (0.0,)


def apply_url_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, plus the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://``, with A-Z lowercased, and the path ends at ``?`` or ``#``. A null URL or one
    without ``://`` has an empty host and path. Among rules of equal length, the first listed takes precedence.
    """
    rule = verdict = F.lit(None).cast("string")
    for candidate in sorted(reversed(rules), key=lambda candidate: len(candidate.name)):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{candidate.host}")
        rule_matches = host_matches & F.col("path").startswith(candidate.path)
        rule = F.when(rule_matches, candidate.name).otherwise(rule)
        verdict = F.when(rule_matches, candidate.verdict).otherwise(verdict)
    return _with_url_parts(pages).withColumns({"rule": rule, "verdict": verdict})


def fit_url_model(
    train_df: DataFrame,
    max_examples: int = 20_000,
    n_buckets: int = 1 << 14,
    reg_param: float = 0.003,
) -> UrlModel:
    """Fit a model on ``url`` and the boolean ``blocked`` label, hash-sampling up to ``max_examples`` distinct rows.

    Unlabelled rows are ignored. With fewer than two classes, returns an intercept-only model based on the
    smoothed fraction of blocked rows.
    """
    examples = (
        _with_url_parts(train_df)
        .select("host", "path", F.col("blocked").cast("double").alias("label"))
        .dropna()
    )
    examples = (
        examples.distinct()
        .orderBy(F.xxhash64("host", "path", "label"))
        .limit(max_examples)
    )
    examples = stage(
        examples.select("label", _ngram_hashes().alias("grams")), "url-examples"
    )
    n_blocked, n_allowed = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not n_blocked or not n_allowed:
        return UrlModel(math.log((n_blocked + 1) / (n_allowed + 1)))
    features = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=n_buckets
    ).transform(examples)
    model = LogisticRegression(regParam=reg_param, maxIter=30).fit(features)
    return UrlModel(model.intercept, model.coefficients.toArray().round(6).tolist())


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the :func:`apply_url_rules` columns and ``block_probability``, replacing any with the same names.

    If no rule matches, the ``verdict`` is block when the probability exceeds ``threshold`` and allow otherwise.
    URLs with no host or path are also classified by the model. Duplicate rows are preserved.
    """

    def compute_log_odds(weights: Column) -> Column:
        def add_weight(acc: Column, ngram: Column) -> Column:
            # Matches the bucket index that HashingTF assigns to an integer term.
            return acc + weights[F.pmod(F.hash(ngram), F.lit(len(model.weights)))]

        return F.aggregate(_ngram_hashes(), F.lit(float(model.intercept)), add_weight)

    log_odds = let(array_literal(model.weights, "array<double>"), compute_log_odds)
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    scored = apply_url_rules(pages, rules).withColumn(
        "block_probability", 1 / (1 + F.exp(-log_odds))
    )
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _with_url_parts(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )


def _ngram_hashes() -> Column:
    """Hash each n-gram of ``#host#`` and ``#path#``, namespaced by URL part. Neither part can contain ``#``."""

    def hash_ngrams(part: str, size: int) -> Column:
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("#"), part, F.lit("#")), F.lit(f"(?s)(?=(.{{{size}}}))."), 1
        )
        return F.transform(ngrams, lambda ngram: F.hash(F.lit(part), ngram))

    return F.concat(
        *(hash_ngrams(part, size) for part in ("host", "path") for size in NGRAM_SIZES)
    )
