"""Toxicity of long made-up texts: length alone makes none toxic, and one offending sentence is found."""

import random

from tally.llm.toxicity import labelled_sample, score_toxicity, train


def test_length_alone_is_not_toxic(spark):
    rng = random.Random(6)
    sentence = lambda: " ".join(rng.choices(["river", "stone", "walked", "under", "green", "lamp", "often", "seven"], k=8))
    # "grulk" and "vossel" stand for offensive words
    texts = [[sentence() for _ in range(rng.randrange(1, 12))] for _ in range(300)]
    for i in range(0, 300, 5):
        texts[i].insert(rng.randrange(len(texts[i])), f"{sentence()} {rng.choice(['grulk', 'vossel'])}")
    docs = spark.createDataFrame([(i, ". ".join(t) + ".") for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    weights = train(labelled_sample(docs, labels, "toxic", labels.doc_id >= 0, 1000))

    clean = ". ".join(s for i, t in enumerate(texts) if i % 5 for s in t) + "."
    mixed = f"{clean} {sentence()} grulk. {clean}"
    rows = spark.createDataFrame([(1, clean), (2, mixed), (3, None), (4, "...")], "doc_id long, text string")
    found = {r.doc_id: r for r in score_toxicity(rows, weights).collect()}
    assert found[1].score < 0.3 <= found[2].score and found[3].score == found[4].score == 0
    assert ["grulk" in mixed[s.start : s.end] for s in found[2].sentences] == [True] and found[1].sentences == []
