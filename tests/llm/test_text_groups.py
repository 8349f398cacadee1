"""Grouping of texts, token counts and language models on made-up texts."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tally.llm import language_id
from tally.llm.language_id import ORDER, KneserNey, endings, identify_languages, sequences_of
from tally.llm.learning import text_groups


def test_groups_hold_whole_words():
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab \n", k=rng.randrange(40))) for _ in range(50)] + [None, "", "x" * 90, "y" * 90 + " z"]
    groups = list(text_groups(texts, 10))
    joined = Counter()
    for i, piece in itertools.chain(*groups):
        joined[i] = (joined[i] or "") + piece
    assert [joined[i] or "" for i in range(len(texts))] == [t or "" for t in texts]
    for group in groups[:-1]:
        assert sum(len(p) for _, p in group) >= 10
    words = Counter(w for _, p in itertools.chain(*groups) for w in p.split())
    assert words == Counter(w for t in texts for w in (t or "").split())


def plain_probability(counts, context, char):
    """Interpolated Kneser-Ney, from the definition."""
    levels = [Counter(counts)]
    while len(next(iter(levels[-1]))) > 1:
        levels.append(Counter(g[1:] for g in levels[-1]))
    chance = 1 / (len(levels[-1]) + 1)
    for length, level in enumerate(reversed(levels)):
        once, twice = (sum(v == n for v in level.values()) for n in (1, 2))
        discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
        before = context[len(context) - length :]
        after = {g: v for g, v in level.items() if g[:-1] == before}
        if after:
            total = sum(after.values())
            chance = max(level[before + char] - discount, 0) / total + discount * len(after) / total * chance
    return chance


def test_model_follows_the_definition():
    counts = Counter()
    for word, n in {"tala": 4, "tale": 2, "late": 1, "eta": 1, "a": 3}.items():
        padded = " " * (ORDER - 1) + word + " "
        counts.update({padded[i : i + ORDER]: n for i in range(len(word) + 1)})
    codes = np.array([[ord(x) for x in g] for g in counts], np.uint64)
    model = KneserNey(codes, np.array(list(counts.values())))
    words = ["tale", "latte", "zeta", "a"]
    sequences, many = sequences_of(words)
    found = np.exp(model.log_probability(endings(sequences)))
    wanted = [plain_probability(counts, g[:-1], g[-1]) for g in ("".join(map(chr, row)) for row in sequences.tolist())]
    assert many.tolist() == [5, 6, 5, 2] and np.allclose(found, wanted)
    alphabet = {g[-1] for g in counts}
    assert math.isclose(sum(plain_probability(counts, "  ta", c) for c in [*alphabet, "?"]), 1)


@pytest.fixture(scope="module")
def documents(spark):
    """Two made-up languages, with repeated, null, empty and letterless texts, and columns with clashing names."""
    rng = random.Random(9)
    words = {"aa": ["tala", "rena", "misa", "lano"], "bb": ["krusch", "welt", "stumpf", "drix"]}
    rows = [(i, " ".join(rng.choices(words[x], k=30)), x) for i, x in enumerate(["aa", "bb"] * 60)]
    rows += [(500, None, "aa"), (501, "", "bb"), (502, "12 !?", None), (503, "KRUSCH! Welt", None), rows[1], (None, "tala rena", None)]
    rows += [(504, "misa " * 300_000, None), (505, "a" * 50_000, None)]
    return spark.createDataFrame([(*r, 0.5, "x") for r in rows], "doc_id long, text string, lang string, score double, costs string")


def test_languages_are_told_apart(spark, documents):
    found = identify_languages(documents, documents.doc_id % 3 != 1).collect()
    assert len(found) == documents.count()
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].lang_pred == ("bb" if i % 2 else "aa") and by_id[i].score > 0.9 for i in range(120))
    assert [by_id[i].lang_pred for i in (500, 501, 502, 503, 504, None)] == ["und", "und", "und", "bb", "aa", "aa"]
    assert all(0 <= r.score <= 1 for r in found) and not by_id[500].familiar


def test_nothing_to_learn_from(documents):
    assert {r.lang_pred for r in identify_languages(documents.where("lang is null")).collect()} == {"und"}
    assert identify_languages(documents.limit(0)).count() == 0


def test_rare_sequences_are_left_out(monkeypatch, documents):
    """Out of the models that workers hold, but not out of the counts."""
    monkeypatch.setattr(language_id, "MOST_SEQUENCES", 12)
    labelled = documents.where("lang is not null")
    wanted = Counter()
    for row in labelled.collect():
        for word in (row.text or "").lower().split():
            padded = " " * (ORDER - 1) + word + " "
            wanted.update((row.lang, padded[i : i + ORDER]) for i in range(len(word) + 1))
    assert {(r.lang, r.sequence): r.n for r in language_id.character_sequences(labelled).collect()} == wanted


def test_large_models_give_the_same_result(monkeypatch, documents):
    learn = documents.doc_id % 3 != 1
    rows = lambda: sorted(((r.doc_id or -1, r.lang_pred, r.familiar, r.score) for r in identify_languages(documents, learn).collect()))
    held = rows()
    monkeypatch.setattr(language_id, "MOST_SEQUENCES", 12)
    monkeypatch.setattr(language_id, "train_languages", None)
    joined = rows()
    assert [r[:3] for r in joined] == [r[:3] for r in held]
    assert np.allclose([r[3] for r in joined], [r[3] for r in held])
