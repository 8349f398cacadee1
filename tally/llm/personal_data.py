"""Personal data in texts: exact patterns, widened by weakly supervised spans.

The exact patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  Looser patterns propose further spans, also of secrets such as access
tokens, which have no exact pattern.  Three labelers vote on each: whether it
has an exact form, whether it looks like known ones, and whether a telling word
stands before it.  Expectation-
maximisation over the counted vote patterns estimates how reliable each labeler
is, and a logistic regression trained on the resulting probabilities decides
about spans by votes and shape.  Accepted spans are added to the exact ones.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.llm.expressions import bind

_NAME, _HOST = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
#: Exact patterns, in the order in which spans that start together are listed.  Possessive
#: repetition and the look-behind keep long runs of letters or digits linear; they match the same spans.
EXACT = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_CODE = r"[A-Za-z0-9_+/=-]"
#: Looser patterns: anything around an @, at least seven digits with separators, and long codes of letters and digits.
LOOSE = {
    "contact": r"(?<![^\s@])[^\s@]++@[^\s@]++",
    "number": r"[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+",
    "secret": rf"(?<!{_CODE})(?=[^0-9\s]*+[0-9])(?=[^A-Za-z\s]*+[A-Za-z]){_CODE}{{20,}}+",
}
KINDS = (*EXACT, *LOOSE)
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Last labels of common host names, and first digits of card and phone numbers.
KNOWN_HOSTS = r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|uk)\W*$"
KNOWN_DIGITS = r"^(?:[3-6]|00|1[ (.-])"
#: Forms of common keys: hash digests in hexadecimal, and prefixes that services give to theirs.
KEY_FORMS = (
    r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{64}"
    r"|AKIA[0-9A-Z]{16}|AIza[A-Za-z0-9_-]{35}|gh[pousr]_[A-Za-z0-9]{36}|glpat-.+|xox[abprs]-.+|sk[_-].+|eyJ.+)$"
)
#: Letters and digits that take turns as in random codes, not as in a word with a number.
MIXED = r"(?:[0-9][^0-9]++){4}"
#: Words that announce a secret, and those that announce other personal data, within the characters before it.
SECRET_CUES = r"(?i)(?:key|token|secret|passw(?:or)?d|pwd|bearer|credentials?)\b[^\n]*$"
CUES = r"(?i)\b(call|phone|tel|fax|mobile|mail|e-mail|contact|card|account|passport|write to)\b[^\n]*$"
CUE_CHARS = 30
VOTES = ("exact", "known", "cue")
ROUNDS = 50
ACCEPT = 0.9


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost matches that don't overlap, as (start, rank, end, value, before); places count code points."""
    span = "struct<start: int, rank: int, end: int, value: string, before: string>"
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("out"))

    def add(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        made = F.struct(
            begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), pair["value"].alias("value"),
            F.right(pair["gap"], F.lit(CUE_CHARS)).alias("before"),
        )
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(made)).alias("out"))

    pairs = bind(gaps, lambda g: F.zip_with(found, F.slice(g, 1, F.size(g) - 1), lambda v, gap: F.struct(v.alias("value"), gap.alias("gap"))))
    return F.aggregate(pairs, start, add, lambda acc: acc["out"])


def exact_spans(text: Column) -> Column:
    """Spans of the exact patterns that pass their checks, by start."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": lambda s: F.length(digits(s)).between(14, 19) & F.call_function("luhn_check", digits(s)),
        "phone": lambda s: F.length(digits(s)).between(10, 15),
    }
    none = F.array().cast("array<struct<start: int, rank: int, end: int, value: string, before: string>>")
    needs = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    found = [
        F.when(F.contains(text, F.lit(needs[k])) & (text.rlike("[0-9]") if k != "email" else F.lit(True)), F.filter(_spans(text, EXACT[k], k), checks[k])).otherwise(none)
        for k in EXACT
    ]
    return F.sort_array(F.concat(*found))


def loose_spans(text: Column) -> Column:
    """Spans of the looser patterns."""
    none = F.array().cast("array<struct<start: int, rank: int, end: int, value: string, before: string>>")
    guard = {"contact": F.contains(text, F.lit("@")), "number": text.rlike("[0-9]"), "secret": text.rlike(f"{_CODE}{{20}}")}
    return F.concat(*(F.when(guard[k], _spans(text, LOOSE[k], k)).otherwise(none) for k in LOOSE))


def _voted(span: Column, exact: Column) -> Column:
    """A loose span's place, votes (1 or 0), number of digits, and whether an exact span overlaps it.

    A missing telling word is a vote too: how often the word stands before
    personal data and before the rest is all that this labeler tells.
    """
    overlaps = F.exists(exact, lambda e: (e["start"] < span["end"]) & (span["start"] < e["end"]))
    value, of_kind = span["value"], lambda kind: span["rank"] == KINDS.index(kind)
    known = F.when(of_kind("contact"), value.rlike(KNOWN_HOSTS)).when(of_kind("secret"), value.rlike(MIXED)).otherwise(value.rlike(KNOWN_DIGITS))
    form = F.when(of_kind("secret"), value.rlike(KEY_FORMS)).otherwise(overlaps)
    cue = F.when(of_kind("secret"), span["before"].rlike(SECRET_CUES)).otherwise(span["before"].rlike(CUES))
    digits = F.length(F.regexp_replace(span["value"], "[^0-9]", ""))
    return F.struct(
        span["start"].alias("start"), span["rank"].alias("rank"), span["end"].alias("end"), form.cast("int").alias("exact"),
        known.cast("int").alias("known"), cue.cast("int").alias("cue"), F.least(digits, F.lit(20)).alias("digits"), overlaps.alias("taken"),
    )


def vote_probabilities(patterns: list[tuple[tuple[int, ...], int]]) -> dict[tuple[int, ...], float]:
    """Probability that spans with each vote pattern are personal data, by expectation-maximisation.

    ``patterns`` pairs votes with how many spans cast them: at most 2 ** len(VOTES) rows.
    Labelers are taken to err independently, and start as rather reliable.
    """
    prior = 0.5
    yes, no = [0.8] * len(VOTES), [0.2] * len(VOTES)
    truth: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS if patterns else 0):
        for votes, _n in patterns:
            odds = math.log(prior / (1 - prior))
            for vote, p, q in zip(votes, yes, no):
                odds += math.log(p / q) if vote else math.log((1 - p) / (1 - q))
            truth[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        total = sum(n for _, n in patterns)
        prior = (1 + sum(n * truth[v] for v, n in patterns)) / (2 + total)
        for i in range(len(VOTES)):
            cast = [(v[i], n * truth[v], n * (1 - truth[v])) for v, n in patterns]
            yes[i] = (8 + sum(a for vote, a, _ in cast if vote)) / (10 + sum(a for _, a, _ in cast))
            no[i] = (2 + sum(b for vote, _, b in cast if vote)) / (10 + sum(b for _, _, b in cast))
    return truth


def _features(span: Column) -> list[Column]:
    flags = [(span[v] == value).cast("double") for v in VOTES for value in (1, 0)]
    kinds = [(span["rank"] == KINDS.index(k)).cast("double") for k in ("contact", "secret")]
    return [*flags, *kinds, (span["digits"] / 20).cast("double")]


def train_classifier(spans: DataFrame) -> list[float]:
    """Coefficients for ``_features`` and, last, the intercept, from ``spans`` (one struct column span)."""
    counted = spans.select("span.rank", "span.digits", *(f"span.{v}" for v in VOTES)).groupBy("rank", "digits", *VOTES).count()
    rows = counted.collect()  # at most kinds x 21 digit counts x vote patterns
    by_votes: dict[tuple[int, ...], int] = {}
    for r in rows:
        votes = tuple(r[v] for v in VOTES)
        by_votes[votes] = by_votes.get(votes, 0) + r["count"]
    truth = vote_probabilities(list(by_votes.items()))
    if not rows:
        return [0.0] * (2 * len(VOTES) + 3) + [-30.0]
    soft = [
        (r["rank"], r["digits"], *votes, label, r["count"] * weight)
        for r in rows
        for votes in [tuple(r[v] for v in VOTES)]
        for label, weight in ((1.0, truth[votes]), (0.0, 1 - truth[votes]))
    ]
    names = ["rank", "digits", *VOTES]
    table = spans.sparkSession.createDataFrame(soft, [*names, "label", "weight"]).withColumn("span", F.struct(*names))
    inputs = [f.alias(f"x{i}") for i, f in enumerate(_features(F.col("span")))]
    vectors = VectorAssembler(inputCols=[f"x{i}" for i in range(len(inputs))], outputCol="features").transform(table.select("label", "weight", *inputs))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(vectors)
    return [*model.coefficients.toArray().tolist(), float(model.intercept)]


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, exact, added) for every row of ``docs`` (doc_id, text): arrays of spans with start, rank in KINDS and end.

    Added spans don't overlap exact ones.  A null text counts as an empty one
    and has no spans.  Repeated rows get the same spans, and an empty table gives
    an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    both = bind(F.struct(exact_spans(text).alias("exact"), loose_spans(text).alias("loose")), lambda s: F.struct(
        F.transform(s["exact"], lambda e: F.struct(e["start"].alias("start"), e["rank"].alias("rank"), e["end"].alias("end"))).alias("exact"),
        F.transform(s["loose"], lambda x: _voted(x, s["exact"])).alias("loose"),
    ))
    found = materialize(docs.select("doc_id", both.alias("found")).select("doc_id", "found.*"), "personal-data")
    *weights, intercept = train_classifier(found.select(F.explode("loose").alias("span")))
    score = lambda s: sum((w * f for w, f in zip(weights, _features(s))), F.lit(intercept))
    new = F.filter("loose", lambda s: ~s["taken"] & (score(s) > math.log(ACCEPT / (1 - ACCEPT))))
    return found.select("doc_id", "exact", F.transform(new, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"))).alias("added"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    kinds = F.lit(list(KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
