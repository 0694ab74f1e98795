from collections import Counter
from random import Random

import pytest

from flowtally.llm.domains import domain_posteriors, fit_domain_model
from flowtally.llm.mixing import MixtureTargets, fit_mixture, resample, tempered_weights
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import SYLLABLES, uses_python_udf, with_conflicting_columns

DOC_SCHEMA = "doc_id long, source string, text string"


def make_mixed_text(rng: Random, **sizes: int) -> str:
    return " ".join(
        word for d, n in sizes.items() for word in rng.choices(SYLLABLES[d], k=n)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [(make_mixed_text(rng, **{domain: 300}), domain) for domain in ("aa", "oo")]
    rows += [(None, "aa"), ("unlabelled", None)]
    return fit_domain_model(make_df(spark, "text string, domain string", rows))


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = Random(2), []
    for doc_id in range(1500):
        aa, oo = rng.choice([(30, 0), (50, 0), (40, 0), (0, 20), (11, 10)])
        source = rng.choice(["hot", "hot", "hot", "cold", None])
        rows.append((doc_id, source, make_mixed_text(rng, aa=aa, oo=oo)))
    return make_df(spark, DOC_SCHEMA, rows)


def test_mixed_and_unknown_texts_get_soft_domain_assignments(spark, model):
    rng = Random(3)
    texts = [
        make_mixed_text(rng, aa=100_000),
        make_mixed_text(rng, aa=20, oo=20),
        "never seen",
        "",
        None,
    ]
    docs = make_df(
        spark, DOC_SCHEMA, [(doc_id, None, text) for doc_id, text in enumerate(texts)]
    )
    posteriors_df = domain_posteriors(docs, model)
    pure, mixed, *unknown = posteriors_df.orderBy("doc_id").collect()
    assert not uses_python_udf(posteriors_df)
    assert pure.posterior[0] > 0.999 and 0.3 < mixed.posterior[0] < 0.7
    assert [(row.n_tokens, row.posterior) for row in unknown] == [
        (n, [0.5, 0.5]) for n in (2, 0, 0)
    ]


def test_expected_and_sampled_tokens_meet_domain_and_source_targets(docs, model):
    targets = MixtureTargets(
        {"aa": 1, "oo": 3, "absent": 5}, sources=tempered_weights(0), tokens=60_000
    )
    mixture = fit_mixture(docs, model, targets)
    expected_tokens = Counter()
    for row in mixture.rates.collect():
        assert row.rate >= 0
        tokens = row.rate * row.n_tokens
        expected_tokens.update({row.source: tokens, "aa": tokens * row.posterior[0]})
    source_targets = {"hot": 20_000, "cold": 20_000, None: 20_000}
    assert expected_tokens == pytest.approx({**source_targets, "aa": 15_000}, rel=0.01)
    assert mixture.expected == pytest.approx(mixture.wanted, rel=0.01)

    sample_df = resample(
        with_conflicting_columns(docs, "rate", "copies", "key", "copy"), mixture
    )
    sampled_tokens = Counter()
    for row in sample_df.collect():
        sampled_tokens[row.source] += len(row.text.split())
    assert sampled_tokens == pytest.approx(source_targets, rel=0.08)
    assert sample_df.count() == sample_df.select("doc_id", "copy").distinct().count()
    assert_same_rows(
        resample(docs.repartition(5), mixture), sample_df.drop("rate", "copies", "key")
    )


@pytest.mark.parametrize("max_rate, best", [(10, 3.0), (2, 2.0)])
def test_infeasible_target_gets_least_squares_rates(spark, model, max_rate, best):
    rows = [(1, "s", "never seen " * 50), (2, "s", "ka " * 100), (3, None, None)]
    docs = make_df(spark, DOC_SCHEMA, rows)
    mixture = fit_mixture(docs, model, MixtureTargets({"oo": 1}, max_rate=max_rate))
    # The first document's sampling rate r minimises (50 r)^2 / 150 + (50 r - 200)^2 / 50.
    rates = dict(mixture.rates.select("doc_id", "rate").collect())
    assert rates == pytest.approx({1: best, 2: 0.0, 3: 0.0}, abs=1e-2)


def test_logs_source_capped_by_max_rate(spark, model, caplog):
    docs = make_df(spark, DOC_SCHEMA, [(1, "large", "ka " * 198), (2, "tiny", "ka ka")])
    fit_mixture(
        docs,
        model,
        MixtureTargets(
            tempered_weights(1), tempered_weights(0), max_rate=8, max_steps=3
        ),
    )
    assert (
        "source 'tiny' misses its target: 100.0 tokens wanted, 16.0 expected"
        in caplog.messages
    )


def test_balances_tokens_across_thousands_of_sources(spark, model):
    docs = make_df(
        spark,
        DOC_SCHEMA,
        [(i, f"s{i}", "ka " * (10 + i % 2 * 20)) for i in range(5000)],
    )
    rates_df = fit_mixture(
        docs,
        model,
        MixtureTargets(tempered_weights(1), tempered_weights(0), tolerance=0.02),
    ).rates
    tokens = [row.rate * row.n_tokens for row in rates_df.collect()]
    assert tokens == pytest.approx([20] * 5000, rel=0.02)


@pytest.mark.parametrize(
    "sources", [tempered_weights(0.5), {"hot": 1, None: 2, "absent": 3}]
)
def test_joined_and_inlined_sources_give_same_mixture(docs, model, sources):
    targets = MixtureTargets(tempered_weights(0.5), sources, max_rate=2, max_steps=2)
    inlined = fit_mixture(docs, model, targets)
    joined = fit_mixture(docs, model, targets, 0)
    rates = [
        dict(mixture.rates.select("doc_id", "rate").collect())
        for mixture in (inlined, joined)
    ]
    assert joined.rates.columns == inlined.rates.columns and rates[1] == pytest.approx(
        rates[0]
    )
    assert joined.wanted == pytest.approx(inlined.wanted)
    assert joined.expected == pytest.approx(inlined.expected)


def test_handles_duplicate_rows_missing_labels_and_empty_input(spark, docs, model):
    targets = MixtureTargets(tempered_weights(0.5), tempered_weights(0))
    unlabelled_model = fit_domain_model(
        make_df(spark, "text string, domain string", [])
    )
    duplicated_df = make_df(
        spark, DOC_SCHEMA, [(None, "a", "ka ta")] * 2 + [(1, "b", "ka ta na ma")]
    )
    sample_df = resample(
        duplicated_df, fit_mixture(duplicated_df, unlabelled_model, targets)
    )
    assert unlabelled_model.domains == ("unknown",)
    assert_same_rows(sample_df.drop("copy"), duplicated_df)
    assert fit_mixture(docs.limit(0), model, targets).rates.isEmpty()
