"""Tests for toxicity classifier chains on held-out texts. The "insults" are made-up words."""

import numpy as np
from pyspark.sql.functions import col

from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import physical_plan, to_sorted_tuples
from tocsin.llm import queries, sparse_logistic
from tocsin.llm.toxicity import drop_toxic, train_chain
from tocsin.session import create_small_table

LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def test_logistic_regression_satisfies_l1_optimality_conditions():
    rng = np.random.default_rng(0)
    design_matrix = np.column_stack([np.ones(500), rng.random((500, 8)) < 0.3])
    labels = (
        rng.random(500)
        < sparse_logistic.sigmoid(3 * design_matrix[:, 1] - 2 * design_matrix[:, 2] - 1)
    ).astype(int)
    train_mask = np.arange(500) % 5 > 0
    sparse_columns = [
        (np.flatnonzero(column), column[column > 0]) for column in design_matrix.T
    ]
    weights = sparse_logistic.fit(sparse_columns, labels, train_mask, penalty=6)
    gradient = (sparse_logistic.sigmoid(design_matrix @ weights) - labels)[
        train_mask
    ] @ design_matrix[train_mask]
    assert abs(gradient[0]) < 0.1 and 2 <= np.count_nonzero(weights[1:]) < 8
    assert (np.abs(gradient + 6 * np.sign(weights)) < np.where(weights != 0, 0.1, 6.1))[
        1:
    ].all()


def test_chain_uses_earlier_predictions_and_scores_full_text(spark):
    def make_text(seed):
        return f"{generate_text(seed, 40)} {f'Grobnik{seed}!' * (seed % 5 == 0)} {'zapzap' * (seed % 7 == 0)}"

    base_labels = [
        (seed, int(seed % 5 == 0), int(seed % 7 == 0)) for seed in range(100, 500)
    ]
    true_labels = [
        (seed, insult, threat, insult | threat) for seed, insult, threat in base_labels
    ]
    noisy_labels = [
        (100, 0, 0, 0),
        (101, None, 0, None),
        (None, 1, 1, 1),
        (9999, 1, 1, 1),
        (-10, 1, 1, 1),
        (77, 0, None, 0),
    ]
    rows = [
        *edge_case_rows(),
        *[(seed, make_text(seed)) for seed in range(100, 500)],
        (500, generate_text(5, 30_000) + " grobniks"),
    ]
    corpus_df = documents(spark, rows)
    chain = train_chain(
        corpus_df,
        create_small_table(spark, true_labels[:300] + noisy_labels, LABELS_SCHEMA),
        ["insult", "threat", "toxic"],
        250,
    )
    scored_df = corpus_df.select(
        "doc_id", chain.probabilities("text").alias("chance")
    ).select("doc_id", "chance.*")
    predictions = [
        (doc_id, *(int(prob > 0.5) for prob in probs))
        for doc_id, *probs in to_sorted_tuples(scored_df)
    ]
    assert len(predictions) == len(rows) and set(true_labels[300:]) <= set(predictions)
    assert min(chain.weights[2][1:3]) > 1
    filtered_df = drop_toxic(corpus_df, chain, ["toxic"])
    assert filtered_df.columns == corpus_df.columns and "Exchange" not in physical_plan(
        filtered_df
    )
    toxic_ids = {500, *(seed for seed, *_, label in true_labels if label)}
    assert [row.doc_id for row in filtered_df.collect()] == [
        doc_id for doc_id, _ in rows if doc_id not in toxic_ids
    ]


def test_term_frequency_is_capped_at_three(spark):
    rows = [
        (seed, generate_text(seed, 30) + " grobnik" * max(seed % 8 - 4, 0))
        for seed in range(160)
    ]
    labels = [(seed, None, None, int("grobnik" in text)) for seed, text in rows]
    chain = train_chain(
        documents(spark, rows),
        create_small_table(spark, labels, LABELS_SCHEMA),
        ["toxic"],
    )
    test_df = documents(
        spark, [(count, " grobnik" * count) for count in (0, 1, 2, 3, 5000)]
    )
    prob_0, prob_1, prob_2, prob_3, prob_5000 = (
        row[0] for row in test_df.select(chain.probabilities("text")["toxic"]).collect()
    )
    assert prob_0 < 0.5 < prob_1 < prob_2 < prob_3 == prob_5000


def test_overfit_classifier_gets_no_positive_downstream_weight(spark):
    # Duplicate texts share an arbitrary label, so the first classifier's in-sample predictions would leak the second's target.
    rows = [(doc_id, f"{doc_id // 14 * 7919 % 1000:03}") for doc_id in range(14 * 60)]
    labels = [(doc_id, label := doc_id // 14 % 2, 0, label) for doc_id, _ in rows]
    chain = train_chain(
        documents(spark, rows),
        create_small_table(spark, labels, LABELS_SCHEMA),
        ["insult", "toxic"],
    )
    assert len(chain.features) >= 30 and chain.weights[1][1] <= 0


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    corpus_df, labels_df = (
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    chain = queries.fit_toxicity_chain(corpus_df, labels_df.filter("doc_id % 4 > 0"))
    held_out_df = corpus_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    outcomes = to_sorted_tuples(
        held_out_df.select(
            col("toxic") == 1, chain.probabilities("text")["toxic"] > 0.5
        )
    )
    assert outcomes.count((False, True)) <= 1 and outcomes.count(
        (True, True)
    ) > outcomes.count((True, False))


def test_chain_trained_on_empty_input_predicts_non_toxic(spark):
    chain = train_chain(
        documents(spark, []),
        create_small_table(spark, [], LABELS_SCHEMA),
        ["insult", "toxic"],
    )
    assert to_sorted_tuples(
        documents(spark, [(1, "text")]).select(chain.probabilities("text")["toxic"])
    ) == [(0.0,)]
    assert drop_toxic(documents(spark, []), chain, ["toxic"]).isEmpty()
