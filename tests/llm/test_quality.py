import numpy as np
import pytest

from tallyhouse.llm.boosting import Boosting
from tallyhouse.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    quality_score,
    text_statistics,
)
from tests.llm.support import (
    assert_preserves_extra_columns,
    make_text,
    with_clashing_columns,
)
from tests.support import collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXTS = [f"{make_text(i, 40)}." if i % 2 else "BUY!! " * (20 + i) for i in range(60)]
LABEL_ROWS = [(i, i % 2) for i in range(60)]


@pytest.fixture(scope="module")
def model(frame, corpus):
    return fit_quality_model(corpus(TEXTS), frame(LABELS_SCHEMA, LABEL_ROWS))


def are_models_equal(first, second):
    return (
        np.array_equal(first.thresholds, second.thresholds)
        and first.prior == second.prior
    )


def test_boosting_learns_feature_interaction_despite_label_noise():
    rng = np.random.default_rng(3)
    samples = rng.random((4000, 4))
    true_labels = (samples[:, 0] > 0.3) ^ (samples[:, 1] > 0.6)
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.05)
    forest = Boosting().fit(samples[:3000], noisy_labels[:3000].astype(float))
    assert (
        (forest.probabilities(samples[3000:]) >= 0.5) == true_labels[3000:]
    ).mean() > 0.97


@pytest.mark.parametrize("seed", range(5))
def test_histogram_split_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    samples = rng.integers(0, 9, (400, 3)).astype(float)
    labels = (samples @ rng.random(3) + rng.normal(size=400) > 5).astype(float)
    forest = Boosting(trees=1, depth=1).fit(samples, labels)
    prior_prob = 1 / (1 + np.exp(-forest.prior))

    def score_split(split):
        right_mask = samples[:, split[0]] > split[1]
        child_labels = labels[right_mask], labels[~right_mask]
        return sum(
            (y - prior_prob).sum() ** 2 / (len(y) * prior_prob * (1 - prior_prob) + 1)
            for y in child_labels
        )

    best_split = max(
        ((feature, value + 0.5) for feature in range(3) for value in range(8)),
        key=score_split,
    )
    assert (forest.features[0, 0], forest.thresholds[0, 0]) == best_split


def test_vectorized_prediction_matches_per_tree_traversal():
    samples = np.random.default_rng(4).integers(0, 5, (300, 3)).astype(float)
    forest = Boosting(trees=5, depth=3).fit(
        samples, (samples.sum(axis=1) > 6).astype(float)
    )

    def predict_one(sample):
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert forest.probabilities(samples) == pytest.approx(
        [predict_one(sample) for sample in samples]
    )


def test_text_statistics_are_independent_of_other_texts_in_batch():
    statistics = text_statistics(
        [b"go", b"", b"Go go GO far.\nGo go GO far.\nend", b"end"]
    )
    doc_stats = {name: values[2] for name, values in statistics.items()}
    assert (
        doc_stats["words"],
        doc_stats["distinct_words"],
        doc_stats["doubled_words"],
    ) == (9, 3 / 9, 4 / 9)
    assert (doc_stats["commonest_word"], doc_stats["upper_case"]) == (6 / 9, 6 / 31)
    assert (doc_stats["distinct_lines"], doc_stats["finished_lines"]) == (2 / 3, 2 / 3)
    assert all(np.isfinite(values[1]) for values in statistics.values())


def test_scores_edge_case_texts(corpus, model):
    clean_text = f"{make_text(99, 40)}."
    documents = corpus(
        [
            (1, None),
            (2, ""),
            (None, clean_text),
            (None, clean_text),
            (3, "BUY!! " * 400_000),
        ]
    )
    scores = [
        score
        for _, score in collect_rows(documents.select("doc_id", quality_score(model)))
    ]
    assert scores[0] == scores[1] > 0.5 > scores[4]
    assert 0 <= scores[2] == scores[3] <= 1


def test_training_ignores_nulls_duplicates_and_extra_columns(frame, corpus, model):
    documents = corpus([*enumerate(TEXTS), (1, TEXTS[1]), (None, "x"), (70, "y")])
    labels = frame(
        LABELS_SCHEMA, [*LABEL_ROWS, LABEL_ROWS[2], (None, 1), (70, None), (80, 0)]
    )
    retrained_model = fit_quality_model(
        with_clashing_columns(documents), labels.selectExpr("*", "1 AS text")
    )
    assert are_models_equal(retrained_model, model)


def test_averages_conflicting_labels(frame, corpus):
    assert (
        fit_quality_model(corpus(["a"]), frame(LABELS_SCHEMA, [(0, 0), (0, 1)])).prior
        == 0
    )


def test_training_respects_max_rows(frame, corpus):
    positive_labels = frame(LABELS_SCHEMA, [(i, 1) for i in range(60)])
    assert fit_quality_model(
        corpus(TEXTS), positive_labels, max_rows=9
    ).prior == pytest.approx(np.log(10))


def test_empty_tables(frame, corpus, model):
    untrained_model = fit_quality_model(corpus(TEXTS), frame(LABELS_SCHEMA))
    assert collect_rows(corpus(["a"]).select(quality_score(untrained_model))) == [
        (0.5,)
    ]
    assert drop_low_quality(corpus(TEXTS), untrained_model).count() == len(TEXTS)
    assert collect_rows(drop_low_quality(corpus([]), model)) == []


def test_filter_keeps_high_quality_rows_and_all_columns(corpus, model):
    assert collect_rows(drop_low_quality(corpus(TEXTS[:4]), model), "doc_id") == [
        (1,),
        (3,),
    ]
    assert_preserves_extra_columns(
        lambda df: drop_low_quality(df, model), corpus(TEXTS[:4])
    )
