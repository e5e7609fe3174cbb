"""Small tables made up for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "time year people way day man thing woman life child world school state family student group".split()


def prose(seed: int, words: int = 60) -> str:
    """Invented sentences; equal seeds give equal texts."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) + ("." if k % 12 == 11 else "") for k in range(words))


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null ids, texts and sources, empty and very long texts, copies, and columns named like inner ones."""
    rows = [(k, prose(k), "en", f"src{k % 3}") for k in range(30)]
    rows += [(30, None, None, None), (31, "", "en", "src0"), (32, " \n\t ", "de", "src1"), (None, prose(3), "en", None)]
    rows += [(33, prose(33, 40_000), "en", "src0"), (34, "x" * 50_000, "en", "src0"), (35, prose(4), "en", "src1"), (35, prose(4), "en", "src1")]
    clashing = ("id", "fingerprint", "slot", "score", "key", "row", "tokens", "length", "target")
    return spark.createDataFrame(
        [(*r, *(7 for _ in clashing)) for r in rows],
        "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} int" for c in clashing),
    )
