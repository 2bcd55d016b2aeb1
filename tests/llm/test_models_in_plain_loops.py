"""The masked language model and the toxicity model against plain loops over single weights."""

from math import exp, log, sqrt, tanh

import numpy as np
import pytest

from flowforge.llm import masked_lm, toxicity


def log_probability(part, around, word):
    """Log-probability of one word between its neighbours, number by number."""
    hidden = [tanh(part["bias"][j] + sum(part["context"][o][a][j] for o, a in enumerate(around))) for j in range(masked_lm.WIDTH)]

    def log_share(weights, bias, chosen):
        sums = [bias[k] + sum(h * weights[j][k] for j, h in enumerate(hidden)) for k in range(masked_lm.CLASSES)]
        return sums[chosen] - log(sum(exp(s) for s in sums))

    group, inner = divmod(int(word), masked_lm.CLASSES)
    return log_share(part["class"], part["class_bias"], group) + log_share(part["word"][group], part["word_bias"][group], inner)


@pytest.fixture()
def case():
    network = masked_lm.WindowNetwork(seed=11)
    texts = [np.array([5, 700, 5, 33, 1023]), np.array([], int), np.array([700])]
    return network, *masked_lm.windows(texts)


def test_every_word_is_predicted_from_both_sides(case):
    network, around, words = case
    edge = masked_lm.EDGE
    assert words.tolist() == [5, 700, 5, 33, 1023, 700]
    assert around.T.tolist() == [[edge, edge, 700, 5], [edge, 5, 5, 33], [5, 700, 33, 1023], [700, 5, 1023, edge],
                                 [5, 33, edge, edge], [edge] * 4]
    want = [log_probability(network.part, a, w) for a, w in zip(around.T, words)]
    assert network.log_probabilities(around, words) == pytest.approx(want, abs=1e-4)


def test_probabilities_of_all_words_add_up_to_one(case):
    network, around, _ = case
    every = np.arange(masked_lm.EDGE)
    same = np.repeat(around[:, 2:3], len(every), axis=1)
    assert np.exp(network.log_probabilities(same, every).astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_a_step_follows_the_numeric_gradient(case):
    network, around, words = case
    before = network.all.astype(np.float64)
    loss = lambda flat: -np.mean([log_probability(network._views(flat), a, w) for a, w in zip(around.T, words)])
    start = dict(zip(masked_lm.SHAPES, np.cumsum([0, *(int(np.prod(s)) for s in masked_lm.SHAPES.values())])))
    at = lambda name, *index: int(start[name] + np.ravel_multi_index(index, masked_lm.SHAPES[name]))
    chosen = [at("context", 1, 5, 3), at("context", 3, masked_lm.EDGE, 0), at("context", 0, 12, 0), at("bias", 7), at("class", 2, 21),
              at("class_bias", 0), at("word", 21, 4, 28), at("word", 3, 4, 28), at("word_bias", 31, 31), at("word_bias", 0, 6)]
    slopes = []
    for i in chosen:
        up, down = before.copy(), before.copy()
        up[i] += 1e-4
        down[i] -= 1e-4
        slopes.append((loss(up) - loss(down)) / 2e-4)
    network.learn(around, words, rate=0.1)
    want = [-0.1 * s / sqrt(1e-3 + s * s) for s in slopes]
    assert (network.all - before)[chosen] == pytest.approx(want, abs=1e-4)
    assert want[2] == 0 and abs(want[0]) > 1e-4


def test_ftrl_updates_one_weight_at_a_time():
    rng = np.random.default_rng(2)
    model = toxicity.Ftrl(intercept=-1.0, rate=0.5, smooth=1.0, l1=0.3, l2=0.1)
    pull, squares = [0.0] * 12, [0.0] * 12

    def weight(i):
        if abs(pull[i]) <= 0.3:
            return 0.0
        return -(pull[i] - (0.3 if pull[i] > 0 else -0.3)) / ((1.0 + sqrt(squares[i])) / 0.5 + 0.1)

    for _ in range(60):
        at = np.flatnonzero(rng.random(12) < 0.4)
        label = int(3 in at)
        chance = 1 / (1 + exp(1.0 - sum(weight(i) for i in at)))
        for i, now in [(i, weight(i)) for i in at]:
            slope = chance - label
            pull[i] += slope - (sqrt(squares[i] + slope ** 2) - sqrt(squares[i])) / 0.5 * now
            squares[i] += slope ** 2
        model.learn(at, label)
    want = [weight(i) for i in range(12)]
    assert model.weights(slice(0, 12)) == pytest.approx(want) and max(want) == want[3] > 0
    assert not model.weights(slice(12, None)).any()


def test_a_score_adds_the_weights_of_the_distinct_features():
    at = toxicity.features(b"Rude word, rude word.")
    assert len(at) == len(set(at.tolist())) and at.tolist() == toxicity.features(b"rude word rude word").tolist()
    model = toxicity.ToxicityModel(at[:3], np.array([1.0, -0.5, 2.0], np.float32), -1.0)
    assert model.score(b"rude word rude word") == pytest.approx(1 / (1 + exp(-1.5)))
    assert model.score(None) == model.score(b"") == pytest.approx(1 / (1 + exp(1.0)))
