"""Tests for domain posteriors on held-out labels and for the optimality of sampling rates."""

import time

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from cairnwatch.llm.domains import fit_domain_classifier
from cairnwatch.llm.mixing import fit_sampling_rates, resample_to_weights
from cairnwatch.llm.queries import domain_mixture
from cairnwatch.llm.tables import (
    DOMAIN_WEIGHTS,
    SCHEMAS,
    read_corpus_table,
    read_domain_labels,
)
from cairnwatch.operators.joins import unmatched
from corpus_pipeline import mix_domains
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import documents, generate_text

MEMBER_SCHEMA = "n_tokens long, posterior array<double>"
LABEL_SCHEMA = "doc_id long, domain string"


def fit_and_collect_rates(spark, rows, targets, **options):
    """Fit sampling rates and return token counts, posteriors and rates as NumPy arrays."""
    rates_df = fit_sampling_rates(
        make_df(spark, MEMBER_SCHEMA, rows).coalesce(1), targets, **options
    )
    return map(np.array, zip(*collect_rows(rates_df), strict=True))


def make_plan_weakref(df):
    """Return a JVM weak reference to the DataFrame's plan, tenured so a minor GC can't clear it."""
    jvm = df.sparkSession._jvm
    plan_ref = jvm.java.lang.ref.WeakReference(df._jdf)
    jvm.System.gc()
    # Python notifies the JVM of released object references once per second.
    time.sleep(1.2)
    return plan_ref


def test_hard_membership_rate_is_target_divided_by_available_tokens(spark):
    rows = [(100, [1.0, 0.0]), (300, [1.0, 0.0]), (50, [0.0, 1.0]), (0, [0.0, 1.0])]
    *_, rates = fit_and_collect_rates(spark, rows, [100, 150])
    assert rates == pytest.approx([0.25, 0.25, 3, 3])


def test_soft_membership_rates_meet_token_targets(spark):
    rng = np.random.default_rng(0)
    rows = [
        (int(rng.integers(500)), rng.dirichlet([0.6, 0.3, 0.1])) for _ in range(200)
    ]
    n_tokens, posteriors, rates = fit_and_collect_rates(
        spark, rows, [8000, 10_000, 12_000]
    )
    assert rates.min() == 0
    assert (rates * n_tokens) @ posteriors == pytest.approx(
        [8000, 10_000, 12_000], rel=0.005
    )


def test_rates_minimize_error_for_infeasible_targets(spark):
    rows = [(100, [0.9, 0.1]), (100, [0.6, 0.4]), (100, [0.2, 0.8])]
    targets = [150, 0]
    n_tokens, posteriors, rates = fit_and_collect_rates(
        spark, rows, targets, max_rate=1.0
    )
    gradient = posteriors @ (
        ((rates * n_tokens) @ posteriors - targets) / (n_tokens @ posteriors)
    )
    assert (rates[0], rates[2]) == (1, 0)
    assert gradient[0] < 0 < gradient[2]
    assert gradient[1] == pytest.approx(0, abs=0.002)


def test_computes_posteriors_and_rates_for_edge_case_rows(spark):
    texts = [
        f"{generate_text(30, n)} {'snow ice' if n % 4 else 'price tax'}"
        for n in range(80)
    ]
    docs_df = documents(spark, [*texts, None, "", "word " * 100_000 + "price tax"])
    docs_df = docs_df.union(docs_df.where("doc_id = 70")).union(
        docs_df.withColumn("doc_id", F.lit(None))
    )
    labels = [(n, "weather" if n % 4 else "money") for n in range(60)]
    labels += [labels[0], (60, None), (61, "other"), (999, "money"), (None, "money")]
    weights = {"weather": 3, "money": 1, "unlabelled": 0}
    rows = sorted(
        collect_rows(
            resample_to_weights(
                docs_df, make_df(spark, LABEL_SCHEMA, labels), weights, 2000
            )
        )
    )

    assert [row[:2] for row in rows] == list(enumerate([*[32] * 80, 0, 0, 100_002]))
    posteriors = np.array([[probability for _, probability in row[2]] for row in rows])
    assert posteriors.sum(axis=1) == pytest.approx(1)
    assert list(posteriors[[*range(60, 80), 82]].argmax(axis=1)) == [1, 0, 0, 0] * 5 + [
        1
    ]
    assert posteriors[70] == pytest.approx(posteriors[71])
    assert all(rate >= 0 and abs(copies - rate) < 1 for *_, rate, copies in rows)


def test_handles_empty_labels_and_empty_corpus(spark):
    empty_labels_df = make_df(spark, LABEL_SCHEMA, [])
    weights = {"a": 9, "b": 1}
    result_df = resample_to_weights(
        documents(spark, ["x y", "z"]), empty_labels_df, weights, max_rate=1.0
    )
    assert_rows(result_df.select("posterior.a", "rate", "copies"), [(0.5, 1.0, 1)] * 2)
    assert_rows(resample_to_weights(documents(spark, []), empty_labels_df, weights), [])


def test_scarce_minority_domain_does_not_downsample_majority_domain(spark):
    docs_df = documents(
        spark, ["price tax"] * 2 + [f"{generate_text(50, n)} snow" for n in range(40)]
    )
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(n, "money" if n < 2 else "weather") for n in range(42)]
    )
    result_df = resample_to_weights(
        docs_df, labels_df, {"weather": 0.8, "money": 0.2}, max_rate=1.0
    )
    assert min(rate for (rate,) in collect_rows(result_df, "rate")) > 0.99


def test_selects_rare_predictive_word_among_frequent_words(spark):
    filler = " ".join(f"w{n}" for n in range(21_000))
    docs_df = documents(
        spark, [f"{filler} {'tax' if n < 4 else 'w0'}" for n in range(12)]
    )
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(n, "money" if n < 4 else "weather") for n in range(1, 11)],
    )
    model = fit_domain_classifier(docs_df, labels_df, ["weather", "money"])
    posteriors = dict(collect_rows(model.posteriors(docs_df), "doc_id", "posterior"))
    assert posteriors[0][1] > 0.8 > 0.2 > posteriors[11][1]


def test_features_over_per_fit_limit_are_added_in_next_fit(spark, monkeypatch):
    monkeypatch.setattr("cairnwatch.llm.domains.FEATURES_PER_FIT", 2)
    docs_df = documents(spark, ["tax", "snow", "price", "ice"] * 5)
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(n, "weather" if n % 2 else "money") for n in range(20)]
    )
    model = fit_domain_classifier(docs_df, labels_df, ["money", "weather"])
    rows = collect_rows(model.posteriors(docs_df), "doc_id", "posterior")
    assert all(posterior[doc_id % 2] > 0.8 for doc_id, posterior in rows)


def test_fit_reads_materialized_vectors_without_udfs(spark, monkeypatch, capsys):
    original_fit = LogisticRegression.fit

    def explain_and_fit(estimator, df):
        df.explain()
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", explain_and_fit)
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(n, "weather" if n % 2 else "money") for n in range(10)]
    )
    fit_domain_classifier(
        documents(spark, ["tax", "snow"] * 5), labels_df, ["money", "weather"]
    )
    plan = capsys.readouterr().out
    assert "FileScan parquet [vector" in plan
    assert "UDF" not in plan


def test_driver_garbage_collects_plans_from_earlier_fits(spark, monkeypatch):
    original_fit = LogisticRegression.fit
    plan_refs = []
    first_plan_retained = []

    def track_plan_and_fit(estimator, df):
        if plan_refs:
            first_plan_retained.append(not plan_refs[0].refersTo(None))
            time.sleep(1.2)
        else:
            plan_refs.append(make_plan_weakref(df))
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", track_plan_and_fit)
    monkeypatch.setattr("cairnwatch.llm.domains.FEATURES_PER_FIT", 1)
    docs_df = documents(spark, ["tax", "snow", "price", "ice", "debt", "hail"] * 4)
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(n, "weather" if n % 2 else "money") for n in range(24)]
    )
    fit_domain_classifier(docs_df, labels_df, ["money", "weather"])
    assert len(first_plan_retained) >= 2
    assert not first_plan_retained[-1]


def test_mix_domains_garbage_collects_plans_from_earlier_stages(spark, tmp_path):
    labels_df = make_df(spark, SCHEMAS["labels"], [(n, n % 2, 0) for n in range(10)])
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(n, "snow" if n % 2 else "debt", "en", "web", 4) for n in range(10)]
    stale_plan_ref = make_plan_weakref(spark.range(10))
    mixed_df = mix_domains(
        spark, make_df(spark, SCHEMAS["documents"], rows), str(tmp_path)
    )
    assert stale_plan_ref.refersTo(None)
    assert_rows(mixed_df.where("text = 'snow'"), rows[1::2])


def test_gradient_aggregation_does_not_reshuffle_features(spark, monkeypatch, capsys):
    plans = []

    def capture_plan_and_anti_join(gradients_df, selected_df, join_keys):
        gradients_df.explain()
        plans.append(capsys.readouterr().out)
        return unmatched(gradients_df, selected_df, join_keys)

    monkeypatch.setattr("cairnwatch.llm.domains.unmatched", capture_plan_and_anti_join)
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(n, "weather" if n % 2 else "money") for n in range(10)]
    )
    fit_domain_classifier(
        documents(spark, ["tax", "snow"] * 5), labels_df, ["money", "weather"]
    )
    assert len(plans) == 2
    assert not any(
        "hashpartitioning" in plan.partition("InMemoryRelation")[0] for plan in plans
    )


def test_domain_classifier_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    domains = list(DOMAIN_WEIGHTS)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    labels_df = read_domain_labels(spark, data_dir)
    model = fit_domain_classifier(
        docs_df, labels_df.where("doc_id % 4 != 0"), domains, max_labelled=2000
    )
    held_out_df = model.posteriors(docs_df.where("doc_id % 4 = 0")).join(
        labels_df, "doc_id"
    )
    rows = collect_rows(held_out_df, "domain", "posterior")
    labels, correct = zip(
        *((label, domains[np.argmax(p)] == label) for label, p in rows), strict=True
    )
    assert np.mean(correct) > 0.93
    assert all(
        np.mean(correct, where=np.array(labels) == domain) > 0.65 for domain in domains
    )


def test_domain_mixture_matches_weights_without_python_udfs(spark, data_dir, capsys):
    mixture_df = domain_mixture(spark, data_dir)
    mixture_pdf = mixture_df.toArrow().to_pandas()
    posteriors = mixture_pdf[[f"p_{domain}" for domain in DOMAIN_WEIGHTS]].to_numpy()
    for multiplier, tolerance in (
        (mixture_pdf.rate, 0.002),
        (mixture_pdf.copies, 0.03),
    ):
        totals = (multiplier * mixture_pdf.n_tokens).to_numpy() @ posteriors
        assert totals / totals.sum() == pytest.approx(
            [*DOMAIN_WEIGHTS.values()], abs=tolerance
        )
    mixture_df.explain()
    plan = capsys.readouterr().out
    assert not [keyword for keyword in ("Python", "Arrow", "RDD") if keyword in plan]
