"""License scan by diagonal voting.

Every run of two and of four consecutive words of a text is hashed and joined to
the places where license templates hold the same run. A match votes for the
diagonal *word position in the text minus word position in the template*: a copied
passage puts its votes on one diagonal, and a few words put in or left out move them
to a neighbouring one. Neighbouring diagonals are merged, a passage's up to its own length apart,
as a page footer may stand in its middle. A merged span counts only
if the runs that it matched cover enough of the template's words: all of them for names,
most of them for passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelens.llm.text import ASCII_SIGNS, pieces, runs_of, text_of, words_of

#: Names of licenses, found where their words stand consecutively.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Other names and short notices, found in the same way.
NOTICE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc0 1 0": "cc0",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
}

#: Passages that the licenses ask to be kept in each copy; found with small changes too.
PASSAGES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
    "apache": "you may not use this file except in compliance with the license you may obtain a copy of the license "
    "at http www apache org licenses license 2 0",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
}

#: Words in a run: phrases vote with the short one, passages with the long one.
SHORT_RUN, LONG_RUN = 2, 4

#: Least share of a passage's words that the matched runs of a span cover.
LEAST_SHARE = 0.7


def _template_runs(spark: SparkSession, names: dict[str, str], notices: dict[str, str], passages: dict[str, str]) -> DataFrame:
    """One row per run of a template, and one without template that every document matches."""
    templates = [(phrase, label, True, SHORT_RUN) for phrase, label in names.items()]
    templates += [(phrase, label, False, SHORT_RUN) for phrase, label in notices.items()]
    templates += [(passage, label, False, LONG_RUN) for label, passage in passages.items()]
    rows = [(0, None, None, None, None, None, 0)]
    for number, (text, label, base, run_length) in enumerate(templates):
        words = words_of(pa.array([text]), ASCII_SIGNS)
        runs, places = runs_of(words.hashes(), words.first, run_length)
        rows += [
            (run, number, label, base, len(words.start), run_length, place)
            for run, place in zip(runs.view(np.int64).tolist(), places.tolist(), strict=True)
        ]
    return spark.createDataFrame(
        rows, "run long, template int, label string, base boolean, length int, run_length int, template_word int"
    )


def _text_runs(batches):
    """All runs of all texts with the word each starts at; run 0 gives the number of words."""
    for batch in pieces(batches, 1 << 20):
        texts = batch.column("text")
        words = words_of(texts, ASCII_SIGNS, lower=True)
        hashes, n = words.hashes(), len(texts)
        document = np.repeat(np.arange(n), words.counts)
        short, long = (runs_of(hashes, words.first, length) for length in (SHORT_RUN, LONG_RUN))
        starts = np.concatenate((short[1], long[1]))
        rows = np.concatenate((np.arange(n), document[starts]))
        places = np.concatenate((words.counts, starts - words.first[document[starts]]))
        runs = np.concatenate((np.zeros(n, np.uint64), short[0], long[0])).view(np.int64)
        text_hash = np.array([xxhash.xxh64_intdigest(t.as_py()) for t in texts], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(rows)), pa.array(text_hash[rows]), pa.array(places.astype(np.int32)), pa.array(runs)],
            ["id", "text_hash", "place", "run"],
        )


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    base: dict[str, str] = BASE_PHRASES,
    notices: dict[str, str] = NOTICE_PHRASES,
    passages: dict[str, str] = PASSAGES,
) -> DataFrame:
    """Find license names, notices and passages in whole texts.

    Returns one row per row of ``docs``: the id, ``n_words`` and ``spans``, an array of
    (label, base, first_word, share), sorted; ``base`` marks the names in ``base``, and
    ``share`` is the part of the template found, 1.0 for names.

    A null or empty text has no words and no spans. Rows may repeat, ids too, and each row
    gets its own result. Other columns are not read. An empty table gives an empty result.
    """
    templates = _template_runs(docs.sparkSession, base, notices, passages)
    texts = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    runs = texts.mapInArrow(_text_runs, f"id {id_type}, text_hash long, place int, run long")
    document = ["id", "text_hash"]
    diagonals = (
        runs.join(F.broadcast(templates), "run")
        .withColumn("diagonal", F.col("place") - F.col("template_word"))
        .groupBy(*document, "template", "label", "base", "length", "run_length", "diagonal")
        .agg(F.count(F.lit(1)).alias("rows"), F.collect_set("template_word").alias("matched"))
    )
    along = Window.partitionBy(*document, "template").orderBy("diagonal")
    drift = F.when(F.col("run_length") == LONG_RUN, F.col("length")).otherwise(0)
    covered = F.flatten(F.transform("matched", lambda start: F.sequence(start, start + F.col("run_length") - 1)))
    spans = (
        diagonals.withColumn("apart", F.col("diagonal") - F.lag("diagonal").over(along) > drift)
        .withColumn("span", F.sum(F.coalesce("apart", F.lit(True)).cast("int")).over(along))
        .groupBy(*document, "template", "label", "base", "length", "run_length", "span")
        .agg(
            F.max("rows").alias("rows"),
            F.min(F.col("diagonal") + F.array_min("matched")).alias("first_word"),
            F.flatten(F.collect_list("matched")).alias("matched"),
        )
        .withColumn("share", F.size(F.array_distinct(covered)) / F.col("length"))
    )
    least = F.when(F.col("run_length") == LONG_RUN, LEAST_SHARE).otherwise(1.0)
    verified = F.when(F.col("share") >= least, F.struct("label", "base", "first_word", "share"))
    return (
        spans.groupBy(*document)
        .agg(
            F.max(F.when(F.col("template").isNull(), F.col("first_word"))).alias("n_words"),
            F.max(F.when(F.col("template").isNull(), F.col("rows"))).alias("copies"),
            F.array_sort(F.collect_list(verified)).alias("spans"),
        )
        .select(F.col("id").alias(id_column), "n_words", "spans", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .drop("copy")
    )


def license_report(scanned: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One line per scanned document: places of license names, labels and the best share found."""
    base = F.filter("spans", lambda s: s["base"])
    starts = F.transform(base, lambda s: s["first_word"].cast("long"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return scanned.select(
        id_column,
        F.col("n_words").cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
