"""Mix documents so that their expected tokens per domain match target shares.

A document belongs to domains by degrees.  A softmax classifier, trained on a
bounded sample of documents with a known domain, gives each text a probability
per domain.  Projected gradient steps then fit a rate for every document so that
the sums of rate x tokens x probability come as close as possible, in least
squares relative to each domain's size, to the target totals.  A rate depends
only on the document's probabilities and the steps taken, and a step is one
number per domain, so no table of rates is carried from step to step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.llm.expressions import unused_name, unused_prefix
from tally.llm.learning import WORDS, Adam, HashedWords, map_texts

BUCKETS = 1 << 14
#: Labelled documents per domain that the classifier is fitted to at most, on average.
ROWS_PER_DOMAIN = 1_000
STEPS = 80
#: Steps end when every domain is within TOLERANCE of the target total, or when a step lowers the squared error by less than GAIN.
TOLERANCE, GAIN = 1e-3, 0.05


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_domains(labelled: DataFrame, domains: list[str], rows: int = ROWS_PER_DOMAIN) -> np.ndarray:
    """Word weights (buckets x domains), the biases last, from ``labelled`` (doc_id, text, domain)."""
    known = labelled.where(F.col("domain").isin(domains))
    counts = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    draw = F.xxhash64("doc_id", "text", F.lit(11)).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    share = F.lit(0.0)
    for domain, n in counts.items():
        share = F.when(F.col("domain") == domain, min(1.0, rows / n)).otherwise(share)
    number = F.array_position(F.lit(domains), F.col("domain")).cast("int") - 1
    sample = known.where(draw < share).select("text", number.alias("label"))

    def make():
        hashed = HashedWords(BUCKETS)
        return lambda text: (np.unique(hashed.ids(WORDS.findall(text.lower()))).astype(np.int32),)

    rows = map_texts(sample, ["label"], make, "ids array<int>", [pa.list_(pa.int32())]).toArrow()
    weights = np.zeros((BUCKETS + 1, len(domains)))
    weights[-1] = [0.0 if d in counts else -30.0 for d in domains]
    texts = [x.values.to_numpy(zero_copy_only=False) for x in rows.column("ids")]
    full = [i for i, ids in enumerate(texts) if len(ids)]
    if not full:
        return weights
    many = np.array([len(texts[i]) for i in full])
    ids, starts = np.concatenate([texts[i] for i in full]).astype(np.int64), np.cumsum(many) - many
    truth = np.eye(len(domains))[rows.column("label").to_numpy()[full]]
    steps = Adam(weights, 0.3)
    for _ in range(STEPS):
        z = np.add.reduceat(weights[ids], starts) / many[:, None] + weights[-1]
        slope = (softmax(z) - truth) / len(full)
        each = np.repeat(slope / many[:, None], many, axis=0)
        words = np.stack([np.bincount(ids, g, BUCKETS) for g in each.T], axis=1)
        steps.update(np.vstack([words, slope.sum(axis=0)]) + 1e-6 * weights)
    return weights


def _rate(posterior: Column, steps: list[list[float]], least: float) -> Column:
    """The rate after ``steps``, starting from 1."""
    if not steps:
        return F.lit(1.0)
    pull = lambda step: sum((posterior[d] * step[d] for d in range(len(steps[0]))), F.lit(0.0))
    return F.aggregate(F.lit(steps), F.lit(1.0), lambda rate, step: F.greatest(F.lit(least), rate - pull(step)))


def fit_rates(members: DataFrame, mix: str, targets: list[float], least: float) -> list[list[float]]:
    """Gradient steps that bring the totals of ``members`` to ``targets`` shares.

    The total is the smallest at which every domain keeps all its tokens if
    ``least`` is 1 or more, and the present total otherwise.
    """
    tokens, posterior = F.col(mix)["tokens"], F.col(mix)["posterior"]
    totals = lambda rate: np.array([float(x or 0) for x in members.agg(*(F.sum(rate * tokens * posterior[d]) for d in range(len(targets)))).first()])
    own = totals(F.lit(1.0))
    if not own.sum():
        return []
    share = np.where(own > 0, targets, 0)
    share = share / share.sum()
    held = share > 0
    want = share * (own.sum() if least < 1 else (own[held] / share[held]).max())
    steps, have, last = [], own, np.inf
    while True:
        gap = (have - want) / np.maximum(own, 1)
        loss = float((gap**2 * own).sum())
        if np.abs(have - want).max() <= TOLERANCE * want.sum() or loss > (1 - GAIN) * last:
            return steps
        last = loss
        steps.append(gap.tolist())
        have = totals(_rate(posterior, steps, least))


def mixing_rates(docs: DataFrame, targets: dict[str, float], carried: list[str], domain: str = "lang", least: float = 0.0) -> DataFrame:
    """``carried`` columns of ``docs`` and a struct ``mix``: tokens, posterior (by domain), rate and copies.

    ``docs`` has doc_id, text and the column ``domain``, which may be null or
    hold values without a target; such documents are placed by their text alone.
    ``rate`` is how often a document is wanted on average, at least ``least``;
    ``copies`` rounds it up or down by a hash of doc_id.  Null and empty texts
    have no tokens.  Where ``docs`` already has a column mix, the name gets
    underscores in front.
    """
    domains, mix = list(targets), unused_name(docs.columns, "mix")
    weights = train_domains(docs.select("doc_id", "text", F.col(domain).alias("domain")), domains)
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        hashed = HashedWords(BUCKETS)

        def of_text(text: str) -> tuple:
            words = WORDS.findall(text.lower())
            ids = np.unique(hashed.ids(words))
            z = sent.value[-1] + (sent.value[ids].mean(axis=0) if len(ids) else 0)
            return ({"tokens": len(words), "posterior": softmax(z).tolist()},)

        return of_text

    kind = pa.struct([("tokens", pa.int64()), ("posterior", pa.list_(pa.float64()))])
    kept = list(dict.fromkeys([*carried, "doc_id"]))
    members = materialize(map_texts(docs, kept, make, f"`{mix}` struct<tokens: bigint, posterior: array<double>>", [kind]), "domain-members")
    steps = fit_rates(members, mix, [targets[d] for d in domains], least)
    posterior = F.col(mix)["posterior"]
    rated_as = unused_prefix(docs.columns, f"{mix}_rate")
    rated = members.withColumn(rated_as, _rate(posterior, steps, least))
    rate = F.col(rated_as)
    draw = F.xxhash64("doc_id", F.lit(13)).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    copies = (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")
    by_domain = F.map_from_arrays(F.lit(domains), posterior)
    return rated.select(
        *carried, F.struct(F.col(mix)["tokens"].alias("tokens"), by_domain.alias("posterior"), rate.alias("rate"), copies.alias("copies")).alias(mix)
    )


def mix_documents(docs: DataFrame, targets: dict[str, float], domain: str = "lang", least: float = 0.0) -> DataFrame:
    """``docs`` with every row repeated or left out as its rate demands."""
    mix = unused_name(docs.columns, "mix")
    rated = mixing_rates(docs, targets, docs.columns, domain, least)
    return rated.withColumn(mix, F.explode(F.array_repeat(F.lit(1), F.col(mix)["copies"]))).select(*docs.columns)
