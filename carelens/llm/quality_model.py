"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. How likely depends on the line itself, on the lines before and
after it, and on what its neighbours are. The model is fitted on labelled documents, of
which each line takes the document's label; a document's quality is the mean chance of its
lines to be good, weighted by their lengths.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import pieces, text_of

#: Labelled documents that a fit takes at most, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 8000

#: Steps of a fit, and the pull of the weights to zero.
STEPS, RIDGE = 250, 1e-4

SYMBOLS = frozenset("#*$%&|<>")

N_FEATURES = 10


class LineModel(NamedTuple):
    """Weights of a fitted model; all speak for *good*."""

    weights: np.ndarray  #: of a line's features and of its neighbours'
    stay: np.ndarray  #: log-odds to follow a bad and a good line with one of its kind
    mean: np.ndarray
    spread: np.ndarray


def line_features(line: str, seen: set[str]) -> tuple[float, ...]:
    """Measures of one line; ``seen`` holds the text's earlier lines and gets this one."""
    words = line.split()
    n, letters = max(len(words), 1), max(len(line), 1)
    symbols = sum(map(line.count, SYMBOLS))
    again = line in seen and bool(words)
    seen.add(line)
    return (
        np.log1p(len(words)),
        min(sum(map(len, words)) / n, 30.0),
        np.log1p(100.0 * symbols / letters),
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(words)) / n,
        sum(not any(map(str.isalpha, w)) for w in set(words)) / n,
        float(line.rstrip()[-1:] in (".", "!", "?", ":", '"')),
        float(line[:1].isupper()),
        sum(map(line.count, "0123456789")) / letters,
        float(again),
    )


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the lines that hold a word; of one empty line if none does."""
    lines = [line for line in text.split("\n") if line.strip()] or [""]
    seen: set[str] = set()
    return np.array([line_features(line, seen) for line in lines], np.float32), np.array([len(x) for x in lines])


def _with_neighbours(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Add the features of the line before and after; at a text's ends zeros and a mark."""
    ends = np.cumsum(sizes)
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    first, last = np.zeros((2, len(features), 1))
    first[ends - sizes], last[ends - 1] = 1, 1
    return np.hstack((features, before * (1 - first), after * (1 - last), first, last, np.ones_like(first)))


def _marginals(odds: np.ndarray, stay: np.ndarray, sizes: np.ndarray):
    """Forward-backward over all texts at once, the longest first so that each step takes a slice.

    Returns each line's chance to be good, the chances that two bad and two good lines
    follow each other from a line to the next, and the log of each text's normalizer.
    """
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")  # texts with more than t lines
    local = np.exp(np.stack((np.minimum(-odds, 0), np.minimum(odds, 0)), 1))  # both scaled by the larger one
    step = np.exp(np.array([[stay[0], 0.0], [0.0, stay[1]]]))
    forward, scale = np.empty_like(local), np.empty(len(local))
    for t, n in enumerate(active):
        at = begins[:n] + t
        x = local[at] * (forward[at - 1] @ step if t else 1.0)
        scale[at] = x.sum(axis=1)
        forward[at] = x / scale[at][:, None]
    backward, pairs = np.ones_like(local), np.zeros((len(local), 2))
    for t in range(len(active) - 1, 0, -1):
        at = begins[: active[t]] + t
        x = local[at] * backward[at] / scale[at][:, None]
        pairs[at - 1] = forward[at - 1] * np.diag(step) * x
        backward[at - 1] = x @ step.T
    return (forward * backward)[:, 1], pairs, np.log(scale) + np.maximum(odds, 0)


def fit(features: np.ndarray, sizes: np.ndarray, good: np.ndarray) -> LineModel:
    """Fit by gradient steps (Adam) on the likelihood of the lines' labels."""
    x = _with_neighbours(features, sizes)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    mean[-1], spread[-1] = 0, 1
    x = (x - mean) / spread
    y, n = np.repeat(good.astype(float), sizes), len(sizes)
    # A long text counts as one text, not as many lines.
    weight = np.repeat(1 / sizes, sizes)
    follows = np.ones(len(x), bool)
    follows[np.cumsum(sizes) - 1] = False
    both = np.stack(((1 - y) * follows, y * follows), 1)
    params = np.zeros(x.shape[1] + 2)
    speed, size = np.zeros_like(params), np.zeros_like(params)
    for k in range(1, STEPS + 1):
        chance, pairs, _ = _marginals(x @ params[:-2], params[-2:], sizes)
        slope = np.append(x.T @ ((y - chance) * weight), ((both - pairs) * weight[:, None]).sum(axis=0)) / n - RIDGE * params
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        params += 0.1 * (speed / (1 - 0.9**k)) / (np.sqrt(size / (1 - 0.99**k)) + 1e-8)
    return LineModel(params[:-2], params[-2:], mean, spread)


def text_scores(model: LineModel, features: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mean chance of each text's lines to be good, weighted by their lengths."""
    odds = ((_with_neighbours(features, sizes) - model.mean) / model.spread) @ model.weights
    chance, begins = _marginals(odds, model.stay, sizes)[0], np.cumsum(sizes) - sizes
    lengths = np.maximum(lengths, 1)
    return np.clip(np.add.reduceat(chance * lengths, begins) / np.add.reduceat(lengths, begins), 0, 1)


def _measured(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = [text_features(t.as_py()) for t in texts]
    return *(np.concatenate(x) for x in zip(*found, strict=True)), np.array([len(f) for f, _ in found])


def _features(batches):
    for batch in pieces(batches):
        features, _, sizes = _measured(batch.column("text"))
        ends = pa.array(np.append(0, np.cumsum(sizes) * N_FEATURES), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("good"), pa.ListArray.from_arrays(ends, pa.array(features.ravel()))], ["good", "features"])


def fit_on(
    docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id", text_column: str = "text",
    documents: int = TRAINING_DOCUMENTS,
) -> LineModel | None:
    """Fit on the documents that ``labels`` marks 1 (good) or 0 (bad), ``documents`` of them at most.

    Rows with another label or a null id are left out. Without both labels there is nothing
    to learn: the result is None.
    """
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("good"))
        .where("good in (0, 1) and id is not null")
        .orderBy(F.xxhash64("id"), "id", "good")
        .limit(documents)
    )
    texts = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("good", "text").mapInArrow(_features, "good int, features array<float>").toArrow()
    good = rows.column("good").to_numpy()
    if len(np.unique(good)) < 2:
        return None
    lists = rows.column("features").combine_chunks()
    return fit(lists.flatten().to_numpy().reshape(-1, N_FEATURES), lists.value_lengths().to_numpy() // N_FEATURES, good)


def quality_of(text: Column, model: LineModel | None) -> Column:
    """The quality of whole texts, from 0 to 1.

    Null and empty texts are scored as one empty line. Without a model every score is 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = pieces([pa.RecordBatch.from_arrays([texts], ["text"])])
        return pa.array(np.concatenate([text_scores(model, *_measured(part.column(0))) for part in parts] or [[]]), pa.float64())

    return score(F.coalesce(text, F.lit("")))
