"""Quality rules under weak supervision.

Each rule looks at one measure of a text and votes *good* or *bad*, or abstains. No rule is
trusted by itself: expectation-maximisation over the votes of all texts estimates how often
each rule votes which way on good and on bad texts, and with that each text gets a posterior
probability of being good. Everything runs as DataFrame operations; texts with equal votes
are counted once, so a step of the estimate reads no more rows than there are ways to vote.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import stored, text_of

#: Words in the windows that count as repeated when a text has them twice.
WINDOW = 8

STEPS = 12

#: Shares of the votes (bad, none, good) that texts of each kind are taken to get at first,
#: and the share of all texts that this belief weighs as much as.
FIRST_BELIEF = {"good": (0.003, 0.197, 0.8), "bad": (0.3, 0.2, 0.5)}
BELIEF_WEIGHT = 0.1

#: Share of bad texts before any rule has voted.
BAD_SHARE = 0.1


class Rule(NamedTuple):
    """Votes bad where ``bad`` holds, else good where ``good`` holds; both over the columns of ``measure``.

    Rules that look for one kind of fault say nothing about texts without it.
    """

    name: str
    bad: str
    good: str = "false"


RULES = (
    Rule("length", "n_words < 10", "n_words >= 50"),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("marks", "n_marks > 0.12 * word_chars"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words", "word_chars between 3 * n_words and 10 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines and n_dup_lines > 2"),
    Rule("repeated_words", "n_repeat_words > 0.3 * n_words"),
    Rule("variety", "n_distinct < 0.1 * n_words", "n_distinct >= 0.3 * n_words"),
    Rule("sentences", "n_stops = 0", "n_stops between 0.01 * n_words and 0.4 * n_words"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, not once for each element of an inner lambda."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in windows found at least twice."""

    def covered(windows: Column) -> Column:
        # Equal windows stand side by side once sorted; each place that has an equal neighbour counts.
        placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        places = lambda rows: F.array_sort(
            F.transform(
                F.filter(rows, lambda r, k: (F.get(rows, k - 1)["w"] == r["w"]) | F.coalesce(F.get(rows, k + 1)["w"] == r["w"], F.lit(False))),
                lambda r: r["i"],
            )
        )
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("sum"))
        add = lambda acc, i: F.struct(
            (i + WINDOW).alias("end"), (acc["sum"] + i + WINDOW - F.greatest(acc["end"], i)).alias("sum")
        )
        return F.aggregate(_let(placed, places), start, add, lambda acc: acc["sum"])

    window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
    windows = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0))), window)
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures of whole texts: words, their characters, symbols, lines and repetition."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = lambda words: F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        F.size(F.array_distinct(words)).alias("n_distinct"),
        _repeated_words(words).alias("n_repeat_words"),
    )
    of_lines = lambda found: F.struct(
        F.size(found).alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines")
    )
    found = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text")).select(
        "id",
        _let(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), of_words).alias("words"),
        _let(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[.!?]")).alias("n_stops"),
        F.regexp_count(text, F.lit(r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]")).alias("n_marks"),
    )
    return found.select("id", "words.*", "lines.*", "n_symbols", "n_stops", "n_marks")


def estimate(patterns: DataFrame, rules: tuple[Rule, ...] = RULES) -> Column:
    """Posterior probability of *good* as a function of the vote columns, fitted on ``patterns``.

    A rule that abstains tells nothing.

    ``patterns`` has a column of votes (-1, 0, 1) for each rule, and ``texts``, how many
    texts voted so.
    """
    believed = {kind: [dict(zip((-1, 0, 1), shares))] * len(rules) for kind, shares in FIRST_BELIEF.items()}
    votes = believed

    def chance() -> Column:
        odds = F.lit(math.log((1 - BAD_SHARE) / BAD_SHARE))
        for k, rule in enumerate(rules):
            against, for_it = (math.log(votes["good"][k][v] / votes["bad"][k][v]) for v in (-1, 1))
            odds += F.when(F.col(rule.name) < 0, against).when(F.col(rule.name) > 0, for_it).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    for _ in range(STEPS):
        weighed = patterns.withColumn("good", F.col("texts") * chance()).withColumn("bad", F.col("texts") - F.col("good"))
        sums = weighed.agg(
            F.sum("texts").alias("texts"),
            *(F.sum(kind).alias(kind) for kind in votes),
            *(F.sum(F.when(F.col(r.name) == v, F.col(kind))).alias(f"{kind} {k} {v}") for kind in votes for k, r in enumerate(rules) for v in (-1, 0, 1)),
        ).first()
        if not sums["texts"]:
            break
        extra = BELIEF_WEIGHT * sums["texts"]
        votes = {
            kind: [{v: ((sums[f"{kind} {k} {v}"] or 0) + extra * believed[kind][k][v]) / (sums[kind] + extra) for v in (-1, 0, 1)} for k in range(len(rules))]
            for kind in votes
        }
    return chance()


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures, votes and ``quality``, the posterior probability of being good, for each row of ``docs``.

    Null texts count as empty: they have no words, and their votes follow from that. Rows may
    repeat. Other columns are not read. An empty table gives an empty result.
    """
    vote = lambda rule: F.expr(f"case when {rule.bad} then -1 when {rule.good} then 1 else 0 end").alias(rule.name)
    measured = stored(measure(docs, id_column, text_column), "text-measures").select("*", *map(vote, rules))
    patterns = stored(measured.groupBy(*(r.name for r in rules)).agg(F.count(F.lit(1)).alias("texts")).coalesce(1), "vote-patterns")
    return measured.withColumn("quality", estimate(patterns, rules)).withColumnRenamed("id", id_column)
