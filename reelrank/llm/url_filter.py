"""URL filtering: explicit allow/block rules first, then logistic regression on hashed character n-grams.

Parsing, feature extraction and scoring use built-in row-level expressions, with no shuffle or Python worker.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import log
from typing import Literal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM_SIZES = (3, 4, 5)
LABELLED_PER_TASK = 20_000


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` (must be lowercase) or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    weights: Sequence[float]
    intercept: float

    def block_chance(self, host: Column, path: Column) -> Column:
        # A single string is constant-folded into an array; planning one literal per weight would take seconds.
        weights = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast(
            "array<double>"
        )

        def add_weight(acc: Column, ngram: Column) -> Column:
            """Add the n-gram's weight, using the feature index that ``HashingTF`` assigns to an integer."""
            return acc + weights[F.pmod(F.hash(ngram), F.lit(len(self.weights)))]

        return 1 / (
            1
            + F.exp(
                -F.aggregate(url_ngrams(host, path), F.lit(self.intercept), add_weight)
            )
        )


def url_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    return F.translate(
        _extract_after_scheme(url, "([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return _extract_after_scheme(url, "[^/?#]*([^?#]*)")


def url_ngrams(host: Column, path: Column) -> Column:
    """Return the distinct character n-gram hashes of host and path. The same n-gram hashes differently in each."""

    def hash_ngrams(part: str, text: Column, size: int) -> Column:
        ngrams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"))
        return F.transform(ngrams, lambda ngram: F.hash(F.lit(part), ngram))

    parts = {"host": F.concat(F.lit("."), host, F.lit(".")), "path": path}
    return F.array_distinct(
        F.concat(
            *[
                hash_ngrams(*part, size)
                for part in parts.items()
                for size in NGRAM_SIZES
            ]
        )
    )


def fit_url_model(
    labelled: DataFrame,
    max_labelled: int = 200_000,
    num_features: int = 1 << 15,
    reg_param: float = 0.001,
) -> UrlModel:
    """Train on at most ``max_labelled`` distinct (``url``, ``label``) rows, where label 1 means block.

    Rows containing nulls are ignored. With only one class, the model predicts a constant probability. With no
    training rows, it allows every URL.
    """
    valid_rows = (
        labelled.selectExpr("url", "double(label) AS label").dropna().distinct()
    )
    sample = valid_rows.orderBy(F.xxhash64("url"), "label").limit(max_labelled)
    total, blocked = sample.agg(F.count("*"), F.expr("count_if(label = 1)")).first()
    if blocked in (0, total):
        return UrlModel([0.0], log((blocked + 0.5) / (total - blocked + 1)))
    partitioned = sample.repartition(total // LABELLED_PER_TASK + 1)
    ngrams = partitioned.select(
        "label", url_ngrams(url_host("url"), url_path("url")).alias("grams")
    )
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="grams", outputCol="features"
    )
    lr_model = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=40
    ).fit(hashing_tf.transform(ngrams))
    return UrlModel(lr_model.coefficients.toArray().tolist(), lr_model.intercept)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Classify ``url``, adding ``host``, ``path``, the longest matching ``rule``, ``block_score`` and ``verdict``.

    The longest matching rule sets the verdict, with ties broken by list order. If no rule matches, the verdict is
    ``block`` for scores of at least 0.5 and ``allow`` otherwise. Null URLs and URLs without ``://`` are classified
    with an empty host and path. Rows are classified independently, without truncation or deduplication. Existing
    columns are preserved unless an added column has the same name. Empty input produces empty output.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def select_first_match(values: Sequence[str], default: Column) -> Column:
        cases = [
            F.when(rule.fits(host, path), value)
            for rule, value in zip(sorted_rules, values, strict=True)
        ]
        return F.coalesce(*cases, default)

    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    matched_rule = select_first_match(
        [rule.name for rule in sorted_rules], F.lit(None).cast("string")
    )
    scored = parsed.withColumns(
        {"rule": matched_rule, "block_score": model.block_chance(host, path)}
    )
    model_verdict = F.expr("if(block_score >= 0.5, 'block', 'allow')")
    return scored.withColumn(
        "verdict",
        select_first_match([rule.verdict for rule in sorted_rules], model_verdict),
    )


def _extract_after_scheme(url: Column | str, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, f"://{pattern}", 1), F.lit(""))
