"""Quality rules whose thresholds are chosen so that they rarely reject good documents.

A few rates are measured on every text: symbols, upper case, repeated lines
and repeated phrases.  A high rate is a sign of junk, but how high differs
between languages.  For every language and rule the cutoff is therefore learnt
from labelled documents: it is lowered step by step for as long as an exact
binomial bound guarantees that the rule rejects no more than its share of the
good ones.  The steps are tested in a fixed order, so they need no correction;
the risk of error is divided over all languages and rules.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spacetile.sources.shared import stage_table

SYMBOLS = "#*$%&|<>"
PHRASE = 5

# Cutoffs are tried from 1 downwards in steps of 1 / STEPS.
STEPS = 200

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines"]


def text_counts(text: str) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text.

    Words are runs without ASCII white space.  ``n_symbols`` counts the
    characters of ``SYMBOLS``, ``n_dup_lines`` the lines with a word that equal
    an earlier line, ``n_repeat_words`` the words inside any five-word phrase
    that the text holds at least twice, ``n_upper`` the words with letters, all
    upper case, of two characters or more, and ``n_lines`` the lines with a word.
    """
    data = text.encode()
    words = data.split()  # at ASCII white space only
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    symbols = sum([data.count(s) for s in (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")])
    repeated = 0
    phrases = list(zip(*[words[i:] for i in range(PHRASE)], strict=False))
    if len(set(phrases)) < len(phrases):
        first: dict[tuple, int] = {}
        inside = bytearray(len(words))
        for i, phrase in enumerate(phrases):
            j = first.setdefault(phrase, i)
            if j != i:
                inside[i:i + PHRASE] = inside[j:j + PHRASE] = b"\1" * PHRASE
        repeated = sum(inside)
    chars = len(b"".join(words).decode())
    upper = sum([w.isupper() and len(w) > 1 for w in words])
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated, upper, len(lines)


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def counts_of(texts: pa.Array) -> pa.Array:
    """Column function: the ``COUNTS`` of a text; null is an empty text."""
    counts = [text_counts(t.as_py() or "") for t in texts]  # one at a time, so that a batch isn't held twice
    return pa.StructArray.from_arrays([pa.array([c[i] for c in counts], pa.int64()) for i in range(len(COUNTS))], COUNTS)


def with_text_counts(docs: DataFrame, carried: str = "doc_id") -> DataFrame:
    """The columns ``carried`` and ``lang`` of every row, and the ``COUNTS`` of its ``text``."""
    return docs.select(carried, "lang", counts_of("text").alias("_counts")).select(carried, "lang", "_counts.*")


def base_failed() -> Column:
    """Too short to judge, or over a fifth of the words in repeated phrases."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rule_rates() -> dict[str, Column]:
    """The rate, from 0 to 1, that each rule limits."""
    def rate(a: str, b: str) -> Column:
        return F.least(F.col(a) / F.greatest(F.col(b), F.lit(1)), F.lit(1.0))

    return {"symbols": rate("n_symbols", "word_chars"), "upper": rate("n_upper", "n_words"),
            "lines": rate("n_dup_lines", "n_lines"), "phrases": rate("n_repeat_words", "n_words")}


def upper_bound(rejected: int, total: int, error: float) -> float:
    """Exact binomial upper confidence bound for a rate, given ``rejected`` of ``total``.

    The largest rate at which so few rejections still have probability ``error``.
    """
    if rejected >= total:
        return 1.0
    logs = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1) for k in range(rejected + 1)]
    low, high = rejected / total, 1.0
    for _ in range(40):
        p = (low + high) / 2
        tail = sum([math.exp(c + k * math.log(p) + (total - k) * math.log1p(-p)) for k, c in enumerate(logs)])
        low, high = (p, high) if tail > error else (low, p)
    return high


def lowest_safe_step(histogram: dict[int, int], limit: float, error: float) -> int:
    """The lowest step such that rejecting all rates above it is proven to be safe.

    ``histogram`` counts good documents by the step their rate reaches.  Steps
    are tested from the top and testing ends at the first failure.
    """
    total, rejected, safe = sum(histogram.values()), 0, STEPS
    for step in range(STEPS - 1, -1, -1):
        rejected += histogram.get(step + 1, 0)
        if total == 0 or rejected / total > limit or upper_bound(rejected, total, error) > limit:
            break
        safe = step
    return safe


def safe_cutoffs(counts: DataFrame, labels: DataFrame, *, false_rejection: float, error: float) -> DataFrame:
    """One row per language with a cutoff for every rule, learnt from all labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  With probability
    ``1 - error`` no language loses more than ``false_rejection`` of its good
    documents to all rules together.  Languages with too few labels to prove
    anything get cutoffs of 1, which reject nothing.
    """
    rates = rule_rates()
    good = labels.where("quality = 1").select("doc_id").distinct()
    held = counts.where(~base_failed()).join(good, "doc_id", "left_semi")
    steps = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.ceil(rate * STEPS).cast("int").alias("step"))
                                for name, rate in rates.items()])).alias("s")
    histogram = stage_table(
        held.select("lang", steps).groupBy("lang", "s.rule", "s.step").count(), "histogram")
    share = false_rejection / len(rates)
    tests = max(1, histogram.select("lang", "rule").distinct().count())

    def choose(key: tuple, rows: pa.Table) -> pa.Table:
        steps = dict(zip(rows["step"].to_pylist(), rows["count"].to_pylist(), strict=True))
        safe = lowest_safe_step(steps, share, error / tests)
        return pa.table({"lang": pa.array([key[0].as_py()], pa.string()), "rule": [key[1].as_py()],
                         "cutoff": [safe / STEPS]})

    chosen = histogram.groupBy("lang", "rule").applyInArrow(choose, "lang string, rule string, cutoff double")
    return chosen.groupBy("lang").agg(
        *[F.coalesce(F.max(F.when(F.col("rule") == name, F.col("cutoff"))), F.lit(1.0)).alias(f"max_{name}")
          for name in rates])


def apply_rules(
    docs: DataFrame, labels: DataFrame, *, false_rejection: float = 0.05, error: float = 0.05
) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, lang, text)``.

    Returns ``doc_id``, ``lang``, the counts, ``base_failed``, the cutoffs of
    the row's language and ``kept``: false if the base rules reject the text or
    one of its rates exceeds its cutoff.  Rows without a language form a group
    of their own, null and empty texts fail the base rules, repeated rows get
    one verdict each, and other columns are ignored.
    """
    counts = stage_table(with_text_counts(docs), "counts")
    cutoffs = stage_table(
        safe_cutoffs(counts, labels, false_rejection=false_rejection, error=error), "cutoffs")
    return judge(counts, cutoffs)


def judge(counts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Attach the cutoffs of each row's language, and the verdict."""
    limits = cutoffs.withColumnRenamed("lang", "of_lang")
    within = F.lit(True)
    for name, rate in rule_rates().items():
        # Compared as steps, exactly as the cutoffs were tested.
        within &= F.ceil(rate * STEPS) <= F.round(F.coalesce(F.col(f"max_{name}"), F.lit(1.0)) * STEPS)
    return (counts.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")), "left").drop("of_lang")
            .withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & within))


def keep_good(
    docs: DataFrame, labels: DataFrame, *, false_rejection: float = 0.05, error: float = 0.05
) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns; thresholds come from ``labels``.

    Null and empty texts go; repeated rows stay or go together.
    """
    cutoffs = stage_table(
        safe_cutoffs(with_text_counts(docs), labels, false_rejection=false_rejection, error=error), "cutoffs")
    whole = docs.select(F.struct("*").alias("row"), "lang", "text")
    return judge(with_text_counts(whole, "row"), cutoffs).where("kept").select("row.*")
