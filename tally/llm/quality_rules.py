"""Quality rules whose cutoffs are certified on labelled documents.

Each document is measured once.  Fixed base rules reject texts that are too
short or repeat themselves.  Every further rule compares one measure with a
cutoff, and that cutoff is chosen per stratum from labelled documents: an exact
binomial test must show that it rejects at most a stated share of the good
documents of the stratum.  The allowed share is divided among the rules and the
error level among all tests (Bonferroni), so with probability ``1 - alpha`` no
stratum loses more than ``max_false_rejection`` of its good documents to these
rules.  A stratum with too few labelled documents gets no cutoff and keeps all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.llm.expressions import WORD_GAP, bind, unused_name, unused_prefix, words_of

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: A cutoff is a multiple of 1 / LEVELS; measures above 1 count as 1.
LEVELS = 20
RULES = ("symbols", "repeats", "duplicate_lines", "capitals")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a WINDOW-word run found at least twice in the text.

    Runs are compared by 64-bit hashes.  The sort is only paid by texts in
    which some run repeats.
    """

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def starts(rows: Column) -> Column:
            same = lambda row, other: F.coalesce(F.get(rows, other)["run"] == row["run"], F.lit(False))
            twice = F.filter(rows, lambda row, i: same(row, i - 1) | same(row, i + 1))
            return F.sort_array(F.transform(twice, lambda row: row["at"]))

        def total(at: Column) -> Column:
            new = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
            return F.aggregate(new, F.lit(0).cast("long"), lambda acc, n: acc + n)

        return bind(bind(ordered, starts), total)

    def runs_of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    repeated = bind(
        bind(F.transform(words, lambda w: F.xxhash64(w)), runs_of),
        lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(covered(runs)),
    )
    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(repeated)


def text_measures(text: Column) -> Column:
    """One struct of counts for a text; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    kept_chars = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = bind(
        words_of(text),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")),
    )
    of_lines = bind(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return F.struct(
        of_words.alias("words"),
        of_lines.alias("lines"),
        kept_chars(WORD_GAP).alias("word_chars"),
        kept_chars(r"[^#*$%&|<>]+").alias("n_symbols"),
        kept_chars(r"[^A-Z]+").alias("n_capitals"),
    )


def _base_failed(m: Column) -> Column:
    n = m["words"]["n_words"]
    return (n < MIN_WORDS) | (100 * m["words"]["n_repeat_words"] > MAX_REPEAT_PERCENT * n)


def _levels(m: Column) -> dict[str, Column]:
    """Each rule's measure in steps of 1 / LEVELS, rounded up; higher is worse."""

    def level(part: Column, whole: Column) -> Column:
        return F.least(F.lit(LEVELS), F.ceil(LEVELS * part / F.greatest(whole, F.lit(1)))).cast("int")

    return {
        "symbols": level(m["n_symbols"], m["words"]["n_words"]),
        "repeats": level(m["words"]["n_repeat_words"], m["words"]["n_words"]),
        "duplicate_lines": level(m["lines"]["n_dup_lines"], m["lines"]["n_lines"]),
        "capitals": level(m["n_capitals"], m["word_chars"]),
    }


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in logarithms; 1 where k exceeds the mean."""
    step = math.log(p) - math.log1p(-p)
    first = n * F.lit(math.log1p(-p))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + F.lit(step)
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    counted = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k > n * p, F.lit(1.0)).otherwise(F.aggregate(counted, start, add, lambda acc: F.exp(acc["total"])))


def certified_cutoffs(
    labelled: DataFrame, max_false_rejection: float = 0.02, alpha: float = 0.05, price: float = 10.0
) -> DataFrame:
    """The level from which each rule rejects in each stratum: (stratum, rule, reject_from).

    ``labelled`` has columns stratum, good (boolean) and the level of each
    rule.  Among the certified levels the one with the most bad documents
    rejected wins, each good document lost counting as ``price`` bad ones; a
    tie goes to the mildest level.  Rules without a useful certified level have
    no row.
    """
    counts = (
        labelled.unpivot(["stratum", "good"], list(RULES), "rule", "level")
        .groupBy("stratum", "rule", "level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    per_rule = "partition by stratum, rule"
    summed = materialize(
        counts.select(
            "stratum", "rule", "level",
            F.expr(f"sum(good) over ({per_rule})").alias("n_good"),
            F.expr(f"sum(good) over ({per_rule} order by level desc)").alias("lost"),
            F.expr(f"sum(bad) over ({per_rule} order by level desc)").alias("caught"),
        ),
        "quality-levels",
    )
    strata = summed.select("stratum").distinct().count()
    tests = max(1, strata * len(RULES) * LEVELS)
    certified = summed.where(
        (F.col("level") > 0)
        & (F.col("caught") > price * F.col("lost"))
        & (binomial_tail(F.col("n_good"), F.col("lost"), max_false_rejection / len(RULES)) <= alpha / tests)
    )
    best = F.struct(F.col("caught") - price * F.col("lost"), F.col("level"))
    return certified.groupBy("stratum", "rule").agg(F.max_by("level", best).alias("reject_from"))


def judge_documents(
    docs: DataFrame, labels: DataFrame, carried: list[str] | None = None, stratum: str = "lang", **risk: float
) -> DataFrame:
    """Measure ``docs`` (doc_id, text and more) and decide which to keep.

    Returns the ``carried`` columns of ``docs`` (all by default) and a struct
    column ``quality`` with the counts, base_failed, failed_rules and kept.  The
    name gets underscores in front where ``docs`` already uses it.  ``labels``
    holds doc_id and quality (1 good, 0 bad; null rows are ignored); of several
    rows for one id the lowest counts.  Null texts have no words and fail; a
    null stratum is a stratum of its own.  Repeated rows are judged alike, and
    an empty table gives an empty result.
    """
    carried = docs.columns if carried is None else carried
    name, at = unused_name(docs.columns, "quality"), unused_prefix(docs.columns, "stratum_key")
    measured = materialize(
        docs.select(
            *dict.fromkeys([*carried, "doc_id"]),
            F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias(at),
            text_measures(F.col("text")).alias(name),
        ),
        "quality-measures",
    )
    m = F.col(name)
    truth = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    labelled = (
        measured.where(~_base_failed(m))
        .select("doc_id", F.col(at).alias("stratum"), *(level.alias(rule) for rule, level in _levels(m).items()))
        .join(truth, "doc_id")
        .select("stratum", (F.col("label") == 1).alias("good"), *RULES)
    )
    # One row per stratum with a certified cutoff; written first so that the planner knows its size.
    cutoffs = materialize(
        certified_cutoffs(labelled, **risk)
        .groupBy(F.col("stratum").alias(f"{at}_of"))
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "reject_from"))).alias(f"{at}_cutoffs")),
        "quality-cutoffs",
    )
    failed = F.filter(
        F.array(*(F.when(level >= F.col(f"{at}_cutoffs")[rule], rule) for rule, level in _levels(m).items())),
        lambda rule: rule.isNotNull(),
    )
    base_failed = _base_failed(m)
    verdict = F.struct(
        m["words"]["n_words"].alias("n_words"),
        m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        m["lines"]["n_dup_lines"].alias("n_dup_lines"),
        m["words"]["n_repeat_words"].alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        failed.alias("failed_rules"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"),
    )
    joined = measured.join(cutoffs, F.col(at) == F.col(f"{at}_of"), "left")
    return joined.select(*carried, verdict.alias(name))


def keep_documents(docs: DataFrame, labels: DataFrame, **risk: float) -> DataFrame:
    """The rows of ``docs`` that pass all rules."""
    name = unused_name(docs.columns, "quality")
    return judge_documents(docs, labels, **risk).where(F.col(name)["kept"]).select(*docs.columns)
