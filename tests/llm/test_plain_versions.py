"""Models and line counts against plain loops that follow their definitions. All data is made up."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerwatch.llm import boilerplate, language
from ledgerwatch.llm.quality import AdditiveModel
from ledgerwatch.llm.toxicity import ToxicityModel
from tests.llm.test_corpus import prose


def test_quality_score_is_the_sum_of_table_entries():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(600, 4))
    model = AdditiveModel(values, (values[:, 0] + values[:, 1] * values[:, 2] > 0).astype(int), rounds=40, pairs=2)
    for row, score in zip(values[:50], model.score(values[:50])):
        bins = [sum(edge <= v for edge in edges) for v, edges in zip(row, model.edges)]
        total = model.intercept + sum(table[b] for table, b in zip(model.tables, bins))
        total += sum(table[bins[a]][bins[b]] for (a, b), table in zip(model.pairs, model.pair_tables))
        assert score == pytest.approx(1 / (1 + math.exp(-total)))
    assert (1, 2) in model.pairs


def test_character_probabilities_equal_kneser_ney_with_dictionaries():
    gram, count = np.unique(language.grams(language.characters(prose(4, 200))), return_counts=True)
    model = language.LanguageModels(["x"], np.zeros(len(gram), int), gram, count)
    levels = {4: dict(zip(gram.tolist(), count.tolist()))}
    for length in (3, 2, 1):
        levels[length] = Counter(g & ((1 << 16 * length) - 1) for g in levels[length + 1])
    totals, kinds, discount = defaultdict(int), defaultdict(int), {}
    for length, counts in levels.items():
        once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
        discount[length] = once / (once + 2 * twice) if once and twice else 0.5
        for g, n in counts.items():
            totals[length, g >> 16] += n
            kinds[length, g >> 16] += 1

    def chance(length, g):
        if not length:
            return 1 / 65536
        g &= (1 << 16 * length) - 1
        lower, context = chance(length - 1, g), (length, g >> 16)
        if context not in totals:
            return lower
        own = max(0, levels[length].get(g, 0) - discount[length])
        return (own + discount[length] * kinds[context] * lower) / totals[context]

    asked = np.concatenate([gram[:200], language.grams(language.characters("zebra kalo quiz mirenx"))])
    assert model.log_probabilities(asked)[:, 0] == pytest.approx([math.log(chance(4, g)) for g in asked.tolist()], rel=1e-4)


def test_toxicity_moves_against_the_slope_of_the_risk():
    rng = random.Random(2)
    toxic = [rng.sample(range(6), 3) for _ in range(40)]
    unlabelled = [rng.sample(range(2, 10), 4) for _ in range(90)]
    prior = 0.2
    start = np.append(np.zeros(10), math.log(prior / (1 - prior)))

    def risk(weights):
        def cost(rows, sign):
            return np.mean([math.log1p(math.exp(sign * (sum(weights[i] for i in r) + weights[-1]))) for r in rows])

        return prior * cost(toxic, -1) + max(0, cost(unlabelled, 1) - prior * cost(toxic, 1))

    moved = ToxicityModel([str(i) for i in range(10)], toxic, unlabelled, prior, steps=1).weights - start
    for i, step in enumerate(np.eye(11) * 1e-5):
        slope = (risk(start + step) - risk(start - step)) / 2e-5
        assert abs(slope) < 1e-6 or np.sign(moved[i]) == -np.sign(slope)
    fitted = ToxicityModel([str(i) for i in range(10)], toxic, unlabelled, prior).weights
    assert risk(fitted) < risk(start)


def test_dropped_lines_equal_a_plain_count(spark):
    rng = random.Random(3)
    pages = []
    for i in range(240):
        host = "large" if i % 3 else rng.choice(["a", "b", "c"])
        pages.append((i, host, [f"line {min(int(rng.expovariate(0.05)), 90)}" for _ in range(rng.randint(0, 9))]))
    rows = [(i, f"https://{host}.example/{i}", "".join(f"<p>{line}</p>" for line in lines)) for i, host, lines in pages]
    found = {r.page_id: r.text for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    for i, host, lines in pages:
        same = [set(x) for _, h, x in pages if h == host]
        shares = {line: sum(line in x for x in same) for line in lines}
        assert found[i] == "\n".join(line for line in lines if not (shares[line] >= 3 and shares[line] > 0.1 * len(same)))
