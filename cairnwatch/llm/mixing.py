"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``n`` tokens, sampling rate ``r`` and posterior ``p`` is expected to contribute
``r * n * p[d]`` tokens to domain ``d``. The rates minimise the squared errors against the domain
targets, each divided by the domain's available tokens, using accelerated projected gradient descent
(Beck and Teboulle, 2009). The rates stay distributed; each step collects only one sum per domain.

This module uses only DataFrame operations; no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnwatch.functions.hashing import keyed_uniform
from cairnwatch.llm.domains import fit_domain_classifier
from cairnwatch.sources.workspace import trigger_driver_gc, stage

# Steps between checkpoints. Intermediate steps are chained as projections without being written.
CHECKPOINT_INTERVAL = 8


def resample_to_weights(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = inf,
    max_labelled: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's sampling rate and copy count for the target domain weights.

    Returns ``doc_id``, ``n_tokens``, ``posterior`` (keyed by domain), ``rate`` and ``copies``.

    A classifier for the domains in ``weights`` is trained on at most ``max_labelled`` rows of
    ``labels`` (``doc_id``, ``domain``). ``total_tokens`` is the token budget, which by default
    covers one epoch of the highest-weighted domain. ``copies`` is the rate stochastically rounded
    using a hash of the id, so its expected value equals the rate.

    Infeasible targets, including those limited by ``max_rate``, are approximated as closely as
    possible. A null or empty text has no tokens but still gets a rate. Rows are deduplicated by
    id, and rows with a null id are dropped.
    """
    if min(weights.values(), default=0) < 0 or not sum(weights.values()) > 0:
        raise ValueError("Weights must not be negative, and one must be positive.")
    domains = list(weights)
    doc_posteriors = stage(
        fit_domain_classifier(docs, labels, domains, max_labelled).posteriors(docs)
    )
    shares = [weight / sum(weights.values()) for weight in weights.values()]
    if total_tokens is None:
        total_tokens = _default_token_budget(doc_posteriors, shares)
    doc_rates = fit_sampling_rates(
        doc_posteriors, [share * total_tokens for share in shares], max_rate
    )

    posterior = F.map_from_arrays(F.lit(domains), "posterior").alias("posterior")
    copies = F.floor(F.col("rate") + keyed_uniform(seed, F.col("doc_id"))).alias(
        "copies"
    )
    return doc_rates.select("doc_id", "n_tokens", posterior, "rate", copies)


def fit_sampling_rates(
    doc_posteriors: DataFrame,
    targets: Sequence[float],
    max_rate: float = inf,
    tolerance: float = 2e-3,
    max_steps: int = 200,
) -> DataFrame:
    """Add a fitted sampling ``rate`` to rows that have ``n_tokens`` and a ``posterior`` array.

    Gradient descent starts from a uniform rate. It stops when the totals converge to within
    ``tolerance`` of the targets, or a step changes them by less than that fraction of the remaining
    error. Dividing each row's gradient by its token count makes a step size of 1 safe on any data,
    and gives documents with equal posteriors the same update.
    """
    available_tokens = _expected_tokens(doc_posteriors, F.lit(1.0), len(targets))
    initial_rate = F.lit(
        min(
            max_rate,
            sum(targets) / sum(available_tokens) if any(available_tokens) else 1.0,
        )
    )
    state = doc_posteriors.withColumns({"rate": initial_rate, "_ahead": initial_rate})
    totals = [inf] * len(targets)
    for step in range(max_steps):
        if step % CHECKPOINT_INTERVAL == 0:
            trigger_driver_gc(doc_posteriors.sparkSession)
        prev_totals, totals = totals, _expected_tokens(
            state, F.col("_ahead"), len(targets)
        )
        error = _l1_distance(totals, targets)
        change = _l1_distance(totals, prev_totals)
        if (
            max(error, change) <= tolerance * sum(targets)
            or change <= tolerance * error
        ):
            break
        gradient = sum(
            F.col("posterior")[domain] * ((total - target) / max(available, 1.0))
            for domain, (total, target, available) in enumerate(
                zip(totals, targets, available_tokens)
            )
        )
        projected = F.least(
            F.greatest(F.col("_ahead") - gradient, F.lit(0.0)), F.lit(max_rate)
        )
        new_rate = F.col("_moved")
        lookahead = new_rate + step / (step + 3) * (new_rate - F.col("rate"))
        state = state.withColumn("_moved", projected).withColumns(
            {"_ahead": lookahead, "rate": new_rate}
        )
        if (step + 1) % CHECKPOINT_INTERVAL == 0:
            state = stage(state.drop("_moved"))
    return state.drop("_ahead", "_moved")


def _l1_distance(left: Sequence[float], right: Sequence[float]) -> float:
    return sum(abs(a - b) for a, b in zip(left, right, strict=True))


def _expected_tokens(
    doc_posteriors: DataFrame, rate: Column, num_domains: int
) -> list[float]:
    """Return the expected token count per domain at the given sampling rates."""
    sums = (
        F.sum(rate * F.col("n_tokens") * F.col("posterior")[d])
        for d in range(num_domains)
    )
    return [
        total or 0.0
        for total in doc_posteriors.agg(F.array(*sums).alias("totals")).first()[0]
    ]


def _default_token_budget(doc_posteriors: DataFrame, shares: Sequence[float]) -> float:
    """Return the token budget that covers one epoch of the highest-weighted domain.

    Each document counts towards its most likely domain. The non-empty domain with the largest
    share sets the budget, so a low-weight domain with little data never shrinks the mix.
    """
    posterior = F.col("posterior")
    tokens = F.col("n_tokens")
    domain_tokens = (
        F.when(posterior[d] == F.array_max(posterior), tokens)
        for d in range(len(shares))
    )
    token_counts = doc_posteriors.agg(*map(F.sum, domain_tokens)).first()
    candidates = (
        (share, count) for share, count in zip(shares, token_counts) if share and count
    )
    share, count = max(candidates, default=(1, 0))
    return count / share
