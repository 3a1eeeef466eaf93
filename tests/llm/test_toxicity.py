"""Tests for the toxicity classifier, evaluated on held-out rows. All insults are synthetic."""

import math
import random

import numpy as np
import pytest

from stridelake.llm.toxicity import (
    FeatureConfig,
    FtrlLearner,
    TrainingConfig,
    fit_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    assign_ids,
    generate_text,
)

EXAMPLES_SCHEMA = "text string, toxic int"


def example(seed):
    """Generate a (text, label) pair. Toxic examples contain either a keyword or an order-sensitive skip-gram."""
    rng = random.Random(seed)
    is_toxic = rng.random() < 0.3
    filler_word = f"any{seed}"
    phrase = (
        rng.choice(["GRAWLIX!", f"you {filler_word} turnip"])
        if is_toxic
        else f"turnip {filler_word} you"
    )
    return f"{generate_text(seed, 20)} {phrase} {generate_text(-seed, 20)}", int(
        is_toxic
    )


def test_ftrl_learner_matches_published_update_rule():
    config = TrainingConfig(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    rng = random.Random(0)
    learner = FtrlLearner(6, config)
    z_sums = [0.0] * 6
    squared_grad_sums = [0.0] * 6

    def compute_weight(slot):
        excess = max(0.0, abs(z_sums[slot]) - config.l1)
        return -math.copysign(excess, z_sums[slot]) / (
            (config.beta + squared_grad_sums[slot] ** 0.5) / config.alpha + config.l2
        )

    for _ in range(200):
        slots = rng.sample(range(6), 3)
        label = int(0 in slots)
        weights = list(map(compute_weight, slots))
        learner.learn(np.array(slots), np.ones(3, np.float32), label)
        gradient = 1 / (1 + math.exp(-sum(weights))) - label
        for slot, weight in zip(slots, weights):
            z_sums[slot] += (
                gradient
                - (
                    (squared_grad_sums[slot] + gradient**2) ** 0.5
                    - squared_grad_sums[slot] ** 0.5
                )
                / config.alpha
                * weight
            )
            squared_grad_sums[slot] += gradient**2
    expected = {slot: compute_weight(slot) for slot in range(6) if compute_weight(slot)}
    assert dict(zip(*learner.nonzero_weights())) == pytest.approx(expected, rel=1e-3)


def test_sharded_training_learns_sparse_model_of_unigrams_and_skip_grams(shuffling):
    rows = [
        *map(example, range(1, 3000)),
        (None, 0),
        ("", 0),
        ("grawlix", None),
        ("grawlix", 7),
    ]
    model = fit_toxicity(
        documents(shuffling, rows, EXAMPLES_SCHEMA),
        training=TrainingConfig(shard_examples=1200),
    )
    assert len(model.slots) < 100

    held_out = dict(enumerate(map(example, range(5000, 5300))))
    held_out[-1] = f"{generate_text(1, 300_000)} grawlix", 1
    scores = model.score(
        documents(shuffling, [(doc_id, text) for doc_id, (text, _) in held_out.items()])
    )
    assert_rows(
        scores.selectExpr("doc_id", "int(score >= 0.3)"),
        [(doc_id, row[1]) for doc_id, row in held_out.items()],
    )

    retrained = fit_toxicity(
        documents(shuffling, rows[::-1] * 2, EXAMPLES_SCHEMA),
        training=TrainingConfig(shard_examples=1200),
    )
    assert dict(zip(retrained.slots, retrained.weights)) == pytest.approx(
        dict(zip(model.slots, model.weights))
    )
    edge_case_rows = model.score(
        documents(shuffling, [(None, None), (1, ""), (1, ""), (2, " ?! ")])
    ).collect()
    assert (
        len(edge_case_rows) == 4
        and len({row.score for row in edge_case_rows}) == 1
        and 0 < edge_case_rows[0].score < 1
    )


def test_empty_training_set_scores_one_half(small):
    model = fit_toxicity(documents(small, [], EXAMPLES_SCHEMA), FeatureConfig(bits=8))
    assert_rows(
        model.score(documents(small, assign_ids(EDGE_CASE_TEXTS))).select("score"),
        [(0.5,)] * len(EDGE_CASE_TEXTS),
    )
    assert model.score(documents(small, [])).isEmpty()
