import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from domicile.llm.frames import load
from domicile.llm.quality import LabelModel, fit_quality_model
from tests.llm.corpora import documents, prose


def junk(seed):
    """Generate synthetic low-quality text by corrupting prose in one of four ways."""
    words = prose(seed).split()
    return [
        " ".join(word.upper() + "!!!" for word in words),
        " ".join(word + "##$" for word in words),
        " ".join(word for word in words[:5] for _ in range(25)),
        " | ".join(word for word in words if len(word) > 4),
    ][seed % 4]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_junk == pytest.approx(accuracies, abs=0.02)
    model_preds = model.posterior(votes) >= 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert np.mean(model_preds == (true_labels.T > 0)) > np.mean(
        majority_preds == (true_labels.T > 0)
    )


def test_model_classifies_unseen_texts_even_when_labeling_functions_abstain(spark):
    model = fit_quality_model(
        documents(spark, [*map(prose, range(160)), *map(junk, range(40))])
    )
    good = [*map(prose, range(500, 520)), prose(1, 6), prose(2, 50_000)]
    bad = [*map(junk, range(500, 520)), "BUY!!! NOW!!! CHEAP!!!", None, "", " \n"]
    scored = model.score(documents(spark, good + bad)).orderBy("doc_id").collect()
    assert [row.accepted for row in scored] == [True] * len(good) + [False] * len(bad)
    assert [row.quality_score for row in scored[-3:]] == [0, 0, 0]


@pytest.mark.parametrize("words", [lambda n: 1 + n % 5, lambda n: 3 * n + 1])
def test_accepts_all_documents_in_clean_corpus(spark, words):
    docs = documents(spark, [prose(n, words(n)) for n in range(100)])
    assert fit_quality_model(docs).score(docs).filter("accepted").count() == 100


def test_held_out_accuracy_against_human_labels(spark, sample_dir):
    docs = load(spark, sample_dir, "documents")
    held_out = load(spark, sample_dir, "labels")
    model = fit_quality_model(docs.join(held_out, "doc_id", "anti"), training_rows=400)
    scored_df = model.score(docs.join(held_out, "doc_id"))
    acceptance_rates = dict(
        scored_df.groupBy("quality").agg(avg(col("accepted").cast("int"))).collect()
    )
    assert acceptance_rates[1] >= 0.99
    assert acceptance_rates[0] <= 0.1
