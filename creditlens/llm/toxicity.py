"""A convolutional toxicity classifier over hashed word embeddings, trained in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.bpe import text_steps
from creditlens.llm.storage import stored
from creditlens.llm.words import word_hashes, word_starts

BUCKETS = 1 << 16
WIDTH = 12
FILTERS = 12
SPANS = (1, 2, 3)
# A word is known by itself and by its first bytes, so that unseen forms of a word count.
PREFIXES = (4, 6)
# Training rows taken of each class, and the longest text among them in bytes.
ROWS_PER_CLASS = 4_000
LONGEST_TRAINING_TEXT = 200_000
# Passes over the training rows: as many as make up the steps, but two at least.
STEPS = 250
BATCH = 64
RATE = 0.15
# Added to the squared gradients of a word: the more, the less a word seen once is trusted.
FIRST_STEP = 0.01
# Parts of the training rows, each scored by a network that has not seen it.
FOLDS = 4
# Bytes of text scored together, which bounds the memory of one step.
STEP_BYTES = 500_000
# Scores that can become a threshold.
THRESHOLDS = [round(0.05 * k, 2) for k in range(1, 20)]
# Rows of a language needed to set a threshold of its own.
LANGUAGE_ROWS = 100

_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word, and where each text's words start.

    Texts are kept apart by empty words (row 0), one less than the widest filter spans.
    """
    gap = max(SPANS) - 1
    data = [t.lower().encode("utf-8", "replace") + b" " for t in texts]
    ends = np.cumsum([len(d) for d in data])
    joined = np.frombuffer(b"".join(data), np.uint8)
    letters = _LETTERS[joined]
    starts = word_starts(letters)
    hashes = np.stack(word_hashes(joined, letters, starts, PREFIXES), axis=1)
    text_of = np.searchsorted(ends, starts, side="right")
    counts = np.bincount(text_of, minlength=len(texts))
    first = np.concatenate([[0], np.cumsum(np.maximum(counts, 1) + gap)])
    out = np.zeros((first[-1], 1 + len(PREFIXES)), np.int64)
    within = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
    out[first[text_of] + within] = 1 + (hashes % np.uint64(BUCKETS - 1)).astype(np.int64)
    return out, first[:-1]


@dataclass
class TextCnn:
    """Word embeddings, filters over 1 to 3 words, the most of each over the text, and a weighted sum."""

    seed: int = 0
    words: np.ndarray = field(init=False)
    filters: list[np.ndarray] = field(init=False)
    offsets: list[np.ndarray] = field(init=False)
    weights: np.ndarray = field(init=False)
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        self.words = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
        self.words[0] = 0
        self.filters = [rng.normal(0, (1 / (n * WIDTH)) ** 0.5, (n, WIDTH, FILTERS)).astype(np.float32) for n in SPANS]
        self.offsets = [np.zeros(FILTERS, np.float32) for _ in SPANS]
        self.weights = rng.normal(0, 0.3, len(SPANS) * FILTERS).astype(np.float32)

    def responses(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """What each filter gives at every word."""
        for n, kernel, offset in zip(SPANS, self.filters, self.offsets, strict=True):
            out = vectors @ kernel[0] + offset
            for k in range(1, n):
                out[:-k] += vectors[k:] @ kernel[k]
            yield out

    def margins(self, texts: list[str]) -> np.ndarray:
        """Raw scores of whole texts."""
        rows, first = word_buckets(texts)
        vectors = self.words[rows[:, 0]]
        for column in range(1, rows.shape[1]):
            vectors += self.words[rows[:, column]]
        most = np.concatenate([np.maximum.reduceat(r, first, axis=0) for r in self.responses(vectors)], axis=1)
        return np.maximum(most, 0) @ self.weights + self.bias

    def scores(self, texts: list[str]) -> np.ndarray:
        """Calibrated probabilities that texts are toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts).astype(np.float64) + self.shift, -40, 40)))

    def fit(self, texts: list[str], labels: np.ndarray, steps: int = STEPS) -> None:
        """Minimise the log loss by stochastic descent with a step per parameter (Adagrad)."""
        rng = np.random.default_rng(self.seed + 1)
        seen = {name: 1e-3 for name in ("words", "weights", "bias", "filters0", "filters1", "filters2", "offsets0", "offsets1", "offsets2")}
        word_seen = np.full(BUCKETS, FIRST_STEP, np.float32)

        def step(name: str, gradient: np.ndarray) -> np.ndarray:
            seen[name] = seen[name] + gradient * gradient
            return RATE * 0.3 * gradient / np.sqrt(seen[name])

        for _ in range(max(2, -(-steps * BATCH // len(texts)))):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                members = order[at : at + BATCH]
                rows, first = word_buckets([texts[i] for i in members])
                ends = np.append(first[1:], len(rows))
                vectors = self.words[rows].sum(axis=1)
                tops, most = [], []
                for response in self.responses(vectors):
                    top = np.stack([a + response[a:b].argmax(axis=0) for a, b in zip(first, ends, strict=True)])
                    tops.append(top)
                    most.append(np.take_along_axis(response, top, axis=0))
                pooled = np.concatenate(most, axis=1)
                active = np.maximum(pooled, 0)
                wrong = (1 / (1 + np.exp(-np.clip(active @ self.weights + self.bias, -30, 30))) - labels[members]).astype(np.float32)
                back = wrong[:, None] * self.weights * (pooled > 0)
                self.weights -= step("weights", wrong @ active / len(members))
                self.bias -= float(step("bias", wrong.mean()))
                for s, n in enumerate(SPANS):
                    g = back[:, s * FILTERS : (s + 1) * FILTERS]
                    kernel = self.filters[s].copy()
                    gradient = np.empty_like(kernel)
                    for k in range(n):
                        place = np.minimum(tops[s] + k, len(rows) - 1)
                        gradient[k] = np.einsum("bf,bfd->df", g, vectors[place]) / len(members)
                        moved = (g[:, :, None] * kernel[k].T).reshape(-1, WIDTH)
                        for column in range(rows.shape[1]):
                            at_rows = rows[place, column].ravel()
                            some = (at_rows > 0) & (np.abs(moved).sum(axis=1) > 0)
                            np.add.at(word_seen, at_rows[some], (moved[some] ** 2).mean(axis=1))
                            np.subtract.at(self.words, at_rows[some], RATE * moved[some] / np.sqrt(word_seen[at_rows[some]])[:, None])
                    self.filters[s] -= step(f"filters{s}", gradient)
                    self.offsets[s] -= step(f"offsets{s}", g.mean(axis=0))

    def calibrate(self, margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """Fit a logistic curve from raw scores to probabilities (Platt scaling), by Newton steps."""
        x = np.stack([margins, np.ones_like(margins)], axis=1).astype(np.float64)
        positive, negative = weights[labels == 1].sum(), weights[labels == 0].sum()
        target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
        w = np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve = (x.T * (weights * p * (1 - p))) @ x + 1e-3 * np.eye(2)
            move = np.linalg.solve(curve, x.T @ (weights * (target - p)) - 1e-3 * w)
            w += np.clip(move, -2, 2)
            if np.abs(move).max() < 1e-6:
                break
        if w[0] > 0:
            self.slope, self.shift = float(w[0]), float(w[1])


@dataclass
class ToxicityModel:
    """A trained classifier with the score at which each language's texts count as toxic."""

    cnn: TextCnn
    thresholds: dict[str, float]
    default_threshold: float = 0.5

    def rejected(self, score: Column, lang: Column) -> Column:
        """Whether a text's score reaches its language's threshold."""
        threshold = F.lit(self.default_threshold)
        for name, value in self.thresholds.items():
            threshold = F.when(lang == name, F.lit(value)).otherwise(threshold)
        return score >= threshold


def best_threshold(counts: np.ndarray) -> float:
    """The threshold with the best F1 score, the one nearest 0.5 among equals.

    ``counts`` has a row per label, 0 and 1, and says how many texts reach exactly the first
    0, 1, 2, ... of ``THRESHOLDS``.
    """
    found = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    f1 = 2 * found[1] / np.maximum(found.sum(axis=0) + found[1, 0], 1e-12)
    return max(zip(THRESHOLDS, f1[1:].tolist(), strict=True), key=lambda x: (round(x[1], 6), -abs(x[0] - 0.5)))[0]


def unseen_margins(docs: DataFrame, nets: list[TextCnn], fold_of: dict) -> DataFrame:
    """Rows ``(doc_id, lang, net, margin)``: each text's raw score by a network that was not trained on it.

    ``fold_of`` gives the network's place in ``nets`` for the ids of training rows; the first scores all others.
    """
    rows = docs.select("doc_id", "lang", "text")
    schema = rows.select("doc_id", "lang", F.lit(0).alias("net"), F.lit(0.0).alias("margin")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([fold_of.get(i, 0) for i in batch.column(0).to_pylist()], np.int32)
            margins = np.zeros(len(own))
            for k in np.unique(own).tolist():
                members = np.flatnonzero(own == k)
                margins[members] = np.concatenate([nets[k].margins(part) for _, part in text_steps(batch.column(2).take(pa.array(members)), STEP_BYTES)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(own), pa.array(margins)], names=schema.names)

    return rows.mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows_per_class: int = ROWS_PER_CLASS, longest: int = LONGEST_TRAINING_TEXT) -> ToxicityModel:
    """Train on the labelled documents: the network on a sample, calibration and thresholds on all.

    ``labels`` holds ``doc_id`` and a column of 0, 1 or null; ``docs`` holds ``doc_id``,
    ``text`` and, for the thresholds only, ``lang``.  The network learns from at most
    ``rows_per_class`` rows of each class, those whose ids hash lowest, less one fold; each
    other fold is left out by a further network.  Then every labelled document, however long,
    is scored by a network that has not seen it.  Counts of these scores, weighted to the
    classes' true shares, calibrate each network and set the thresholds.  With one class
    only, every text gets that class's share as its score.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y"))
    totals = {r["y"]: r["n"] for r in known.groupBy("y").agg(F.count("*").alias("n")).collect()}
    chosen = None
    for y in totals:
        some = known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    cnn = TextCnn()
    if len(totals) < 2:
        cnn.weights[:] = 0
        cnn.shift = 30.0 if 1 in totals else -30.0
        return ToxicityModel(cnn, {})
    rows = (
        docs.where(F.octet_length("text") <= longest).select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"], kind="stable")
    )
    if rows.empty:
        return ToxicityModel(cnn, {})
    y, texts = rows["y"].to_numpy(), rows["text"].tolist()
    rng = np.random.default_rng(0)
    fold_of = {}
    for c in (0, 1):
        ids = rows["doc_id"][y == c].drop_duplicates().tolist()
        fold_of |= {ids[i]: FOLDS - 1 - k % FOLDS for k, i in enumerate(rng.permutation(len(ids)).tolist())}
    own = np.array([fold_of[i] for i in rows["doc_id"].tolist()])
    nets = [cnn, *(TextCnn() for _ in range(FOLDS - 1))]
    for k, net in enumerate(nets):
        if (own != k).any():
            net.fit([t for t, f in zip(texts, own, strict=True) if f != k], y[own != k])
    margins = stored(docs.sparkSession, unseen_margins(docs, nets, fold_of).join(known, "doc_id").select("lang", "y", "net", "margin"), "toxicity_margins")

    bins = margins.groupBy("net", "y", F.floor(F.col("margin") * 20)).agg(F.avg("margin").alias("margin"), F.count("*").alias("n")).orderBy("net", "y", "margin").toPandas()
    score = F.lit(0.0)
    for k, net in enumerate(nets):
        seen = bins[bins["net"] == k]
        if seen["y"].nunique() == 2:
            weights = (seen["n"] * seen["y"].map(totals) / seen.groupby("y")["n"].transform("sum")).to_numpy(float)
            net.calibrate(seen["margin"].to_numpy(), seen["y"].to_numpy(), weights * seen["n"].sum() / weights.sum())
        score = F.when(F.col("net") == k, 1 / (1 + F.exp(-(F.col("margin") * net.slope + net.shift)))).otherwise(score)
    reached = sum((score >= t).cast("int") for t in THRESHOLDS)
    counts: dict[str | None, np.ndarray] = {}
    for r in margins.groupBy("lang", "y", reached.alias("reached")).agg(F.count("*").alias("n")).collect():
        counts.setdefault(r["lang"], np.zeros((2, len(THRESHOLDS) + 1)))[r["y"], r["reached"]] = r["n"]
    thresholds = {v: best_threshold(c) for v, c in sorted((v, c) for v, c in counts.items() if v) if c.sum() >= LANGUAGE_ROWS and c.sum(axis=1).all()}
    return ToxicityModel(cnn, thresholds, best_threshold(sum(counts.values())))


def add_score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Replace every row's ``text`` by the score of the whole text, which alone decides it; null counts as empty."""
    docs = docs.drop(name)
    cnn = model.cnn
    schema = docs.select("*", F.lit(0.0).alias(name)).drop("text").schema
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [cnn.scores(run) for _, run in text_steps(batch.column(place), STEP_BYTES)]
            column = pa.array(np.concatenate(scores) if scores else np.empty(0))
            others = [c for i, c in enumerate(batch.columns) if i != place]
            yield pa.RecordBatch.from_arrays([*others, column], names=schema.names)

    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, whose labels are never learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_on_folder(spark, data_dir: str) -> ToxicityModel:
    """Train on the labelled documents of a data folder that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return train(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)


def score_documents(spark, data_dir: str) -> DataFrame:
    """Score every document of a data folder.

    Rows ``(doc_id, held_out, score, predicted, rejected)``: ``predicted`` is 1 from a score
    of 0.5, ``rejected`` applies the threshold of the document's language.
    """
    model = train_on_folder(spark, data_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    return add_score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), model.rejected(F.col("score"), F.col("lang")).alias("rejected"),
    )
