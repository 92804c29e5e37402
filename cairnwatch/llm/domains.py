"""Classify documents by domain without running Python on the executors.

A document's features are its distinct tokens plus two bucketed statistics: length and lexical
diversity. The model is a sparse multinomial logistic regression which, unlike naive Bayes, is
robust to correlated features such as words from the same language.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, inf, sqrt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnwatch.operators.joins import unmatched
from cairnwatch.operators.rows import with_column_evaluated_once
from cairnwatch.sources.workspace import trigger_driver_gc, stage

# Tokens are words and runs of punctuation.
TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
DIVERSITY_BINS = 10
# The L1 penalty is LASSO_SCALE / sqrt(n_examples), so it shrinks at the rate of sampling noise.
LASSO_SCALE = 0.15
MAX_ITERATIONS = 30
# Each task sends a full gradient per iteration, so it needs many examples to amortize the cost.
EXAMPLES_PER_TASK = 5000
# Maximum number of features added to the active set per fit. The rest are deferred to later fits.
FEATURES_PER_FIT = 20_000
# Features whose gradient exceeds this fraction of the penalty are added early to reduce refits.
FEATURE_ENTRY_RATIO = 0.8


@dataclass(frozen=True)
class DomainClassifier:
    """Linear classifier whose logits are ``biases`` plus a document's feature ``weights``."""

    biases: Sequence[float]
    weights: Mapping[str, Sequence[float]]

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``posterior``, a probability array in domain order.

        Null or empty text has no tokens and is scored on length and diversity alone. Rows sharing
        an id are treated as duplicates of one document, and rows with a null id are dropped.
        """
        weight_map = F.from_json(
            F.lit(json.dumps(self.weights)), "map<string, array<double>>"
        )
        one_row = docs.sparkSession.range(1, numPartitions=1)
        weights = one_row.select(F.explode(weight_map).alias("feature", "weights"))
        exploded = F.posexplode("features").alias("position", "feature")
        features = _with_features(
            docs.select("doc_id", "text").filter(F.isnotnull("doc_id"))
        )
        weighted = features.select("doc_id", "n_tokens", exploded)
        weighted = weighted.join(F.broadcast(weights), "feature", "left")

        n_copies = F.count_if(F.col("position") == 0)
        scores = [
            bias + F.coalesce(F.sum(F.col("weights")[domain]) / n_copies, F.lit(0.0))
            for domain, bias in enumerate(self.biases)
        ]
        scored = weighted.groupBy("doc_id").agg(
            F.max("n_tokens").alias("n_tokens"), F.array(*scores).alias("scores")
        )
        odds = F.transform("scores", lambda score: F.exp(score - F.array_max("scores")))
        total = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
        posterior = F.transform("odds", lambda x: x / total).alias("posterior")
        return scored.withColumn("odds", odds).select("doc_id", "n_tokens", posterior)


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_labelled: int = 20_000,
) -> DomainClassifier:
    """Fit a classifier for ``domains`` using the ``doc_id`` and ``domain`` pairs in ``labels``.

    At most ``max_labelled`` examples are sampled by id hash. Features have no minimum frequency.
    Labels outside ``domains`` are ignored. A domain without examples is never predicted, unless no
    domain has any, in which case all are equally likely.
    """
    eligible = labels.select("doc_id", "domain").filter(
        F.col("domain").isin(list(domains))
    )
    eligible = eligible.join(docs.select("doc_id"), "doc_id", "semi").distinct()
    sample = stage(
        eligible.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(max_labelled)
    )
    n_examples, seen = sample.agg(
        F.count("*"), F.sort_array(F.collect_set("domain"))
    ).first()
    if len(seen) < 2:
        return DomainClassifier(
            [0.0 if name in seen or not seen else -inf for name in domains], {}
        )

    examples = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").distinct()
    )
    label = (F.array_position(F.lit(seen), F.col("domain")) - 1).alias("label")
    example_id = F.monotonically_increasing_id().alias("example")
    examples = stage(_with_features(examples).select(example_id, "features", label))
    features, model = _fit_lasso(examples, LASSO_SCALE / sqrt(n_examples))

    def reindex(values: Sequence[float], default: float) -> list[float]:
        return [
            float(values[seen.index(name)]) if name in seen else default
            for name in domains
        ]

    columns = zip(features, model.coefficientMatrix.toArray().T, strict=True)
    weights = {
        feature: reindex(column, 0.0) for feature, column in columns if column.any()
    }
    return DomainClassifier(reindex(model.interceptVector, -inf), weights)


def _fit_lasso(
    examples: DataFrame, penalty: float
) -> tuple[list[str], LogisticRegressionModel]:
    """Fit a lasso with an active-set method, returning its features in column order and the model.

    A feature's optimal weight is zero unless its gradient magnitude exceeds the penalty. Each
    iteration adds the features with the largest gradients and refits, until no inactive feature's
    gradient exceeds the penalty.
    """
    class_sizes = [
        count for _, count in sorted(examples.groupBy("label").count().collect())
    ]
    spark = examples.sparkSession
    n_examples = sum(class_sizes)
    is_eligible = F.col("slope") > FEATURE_ENTRY_RATIO * penalty
    regression = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=penalty,
        elasticNetParam=1.0,
        maxIter=MAX_ITERATIONS,
    )
    postings = examples.select(
        "example", F.explode("features").alias("feature")
    ).groupBy("feature")
    postings = postings.agg(
        F.sort_array(F.collect_list("example")).alias("examples")
    ).persist()
    try:
        # Materialize the cache so Spark knows it is partitioned by feature and can compute
        # gradients without a shuffle.
        postings.count()
        features, active_set = [], postings.select("feature").limit(0)
        residuals = _compute_residuals(
            examples, F.lit([n / n_examples for n in class_sizes]), len(class_sizes)
        )
        candidates = _select_top_features(
            _compute_gradients(postings, residuals, n_examples), active_set
        )
        while not features or not candidates.filter(F.col("slope") > penalty).isEmpty():
            ranked = candidates.orderBy(F.desc("slope"), "feature")
            selected = ranked.limit(
                max(candidates.filter(is_eligible).count(), 1)
            ).select("feature")
            active_set = active_set.union(selected)
            features += [feature for (feature,) in selected.collect()]
            vectorizer = CountVectorizerModel.from_vocabulary(
                features, "features", "vector"
            )
            # Without staging, every iteration's job would ship its own copy of the vocabulary.
            vectors = stage(
                vectorizer.transform(examples).select("vector", "label", "example")
            )
            trigger_driver_gc(spark)
            model = regression.fit(
                vectors.coalesce(ceil(n_examples / EXAMPLES_PER_TASK))
            )
            trigger_driver_gc(spark)
            residuals = _compute_residuals(
                model.transform(vectors),
                vector_to_array("probability"),
                len(class_sizes),
            )
            candidates = _select_top_features(
                _compute_gradients(postings, residuals, n_examples).filter(is_eligible),
                active_set,
            )
    finally:
        postings.unpersist()
    return features, model


def _compute_residuals(
    examples: DataFrame, posterior: Column, n_labels: int
) -> DataFrame:
    """Return each ``example`` with a residual column per label: one-hot target minus posterior."""
    residuals = (
        ((F.col("label") == label).cast("int") - F.col("posterior")[label]).alias(
            f"miss_{label}"
        )
        for label in range(n_labels)
    )
    return with_column_evaluated_once(examples, "posterior", posterior).select(
        "example", *residuals
    )


def _compute_gradients(
    postings: DataFrame, residuals: DataFrame, n_examples: int
) -> DataFrame:
    """Compute the gradient magnitude (``slope``) per ``feature`` from its examples' residuals.

    Gradients are divided by the feature's standard deviation to match the scale of the penalty.
    """
    exploded = postings.select("feature", F.explode("examples").alias("example"))
    stddev = F.sqrt(
        F.count("*") * (n_examples - F.count("*")) / (n_examples * (n_examples - 1))
    )
    max_gradient = (
        F.greatest(*(F.abs(F.sum(name)) for name in residuals.drop("example").columns))
        / n_examples
    )
    gradient = F.coalesce(F.try_divide(max_gradient, stddev), F.lit(0.0)).alias("slope")
    return (
        exploded.join(F.broadcast(residuals), "example")
        .groupBy("feature")
        .agg(gradient)
    )


def _select_top_features(gradients: DataFrame, active_set: DataFrame) -> DataFrame:
    """Return ``feature`` and ``slope`` for the inactive features with the largest gradients."""
    inactive = unmatched(gradients, active_set.hint("shuffle_hash"), ["feature"])
    return stage(inactive.orderBy(F.desc("slope"), "feature").limit(FEATURES_PER_FIT))


def _with_features(docs: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and the ``features`` array.

    The length and diversity features contain a space, so they cannot collide with a token.
    """
    tokens = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(TOKEN_PATTERN), 0
    )
    tokenized = with_column_evaluated_once(
        with_column_evaluated_once(docs, "tokens", tokens),
        "distinct",
        F.array_distinct("tokens"),
    )
    n_tokens = F.size("tokens").cast("long")
    diversity = F.floor(
        DIVERSITY_BINS * F.size("distinct") / F.greatest(n_tokens, F.lit(1))
    )
    length = F.floor(F.log2(n_tokens + 1))
    stats = F.array(
        F.concat(F.lit("length "), length), F.concat(F.lit("variety "), diversity)
    )
    return tokenized.withColumns(
        {"n_tokens": n_tokens, "features": F.concat(stats, "distinct")}
    )
