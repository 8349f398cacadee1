"""Secrets that have no exact pattern are found by votes."""

import random

from tally.llm.personal_data import KINDS, personal_data


def test_secrets_are_added_and_plain_codes_are_not(spark):
    rng = random.Random(7)
    # made-up tokens, and long codes without a telling word before them
    tokens = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(40)]
    texts = [f"Set token = \"{t}\" and mail to ann{i}@post.org" for i, t in enumerate(tokens)]
    texts += [f"See chapter-{i}-of-the-long-manual and mail to bob{i}@post.org" for i in range(40)] + [None, "", "x1" * 20_000]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        added = [(KINDS[s["rank"]], texts[r.doc_id][s.start : s.end]) for s in r.added]
        assert added == ([("secret", tokens[r.doc_id])] if r.doc_id < 40 else [])
        assert len(r.exact) == (r.doc_id < 80)
