"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

The forest learns from labelled findings.  Where a team has reviewed findings of its own,
those serve; otherwise findings are labelled by rules that leave every unclear case open,
and the forest decides the open ones by what they have in common with the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run of 12 or more characters of keys and hashes with a digit in it.
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}={0,2}")
# Any value given to a name with a credential's word in it, such as secret_key or DB_PASSWORD_RO.
# The name is read from its last such word on, which keeps the search linear.
_WORD = r"(?:passw(?:or)?d|passphrase|pwd|secret|token|credential|(?:api|access|private)[_-]?key)"
GIVEN = re.compile(rf"{_WORD}(?:(?!{_WORD})[\w.-])*+[\"']?\s?[^\S\n]*+[=:]\s?[^\S\n]*+[\"']?([^\s\"'<>]{{6,}})", re.I)
# The password of a URL such as scheme://user:password@host, and what stands before it.
IN_URL = re.compile(r"://[^\s/:\"'<>]*+:([^\s/\"'<>]+)@")
URL_USER = re.compile(r"://[^\s/:\"'<>]*:$")
# Formats that providers give their keys.
KNOWN_KEYS = re.compile(r"AKIA[A-Z2-7]{16}|ASIA[A-Z2-7]{16}|gh[pousr]_[A-Za-z0-9]{36}|AIza[A-Za-z0-9_-]{35}|xox[abp]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{24,}")
# Words before a value that speak for and against a secret, and words of stand-in values.
CREDENTIAL_WORDS = re.compile(r"passw(?:or)?d|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential|auth|bearer|pwd", re.I)
HARMLESS_WORDS = re.compile(r"sha-?(?:1|256|512)|md5|checksum|digest|commit|revision|uuid|guid|etag|version|isbn|phone|card|order|invoice", re.I)
PLAIN_WORD = re.compile(r"(?:[^\W\d_]?[^\W\d_A-Z]+|[A-Z]+)[.,;:!?)]*")
STAND_INS = re.compile(r"example|changeme|dummy|sample|placeholder|your[_-]|x{4,}|0{6,}|1234567|abcdef|test", re.I)
TEST_PATHS = re.compile(r"test|example|sample|fixture|mock|doc", re.I)
UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
BEFORE, AFTER = 48, 24
# Labelled findings used for training, and words of the dictionary taken from around them.
MOST_FINDINGS = 8_000
DICTIONARY_WORDS = 2_000
TREES, DEPTH, LEAF = 24, 8, 4
FINDING = "value string, before string, after string, path string"


def find(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in a text, in order.

    Candidates of different patterns may overlap: whether a long one is a secret says
    nothing about a key or password inside it.
    """
    spans = {m.span() for pattern in (RANDOM, KNOWN_KEYS) for m in pattern.finditer(text)}
    if ":" in text or "=" in text:
        spans |= {m.span(1) for pattern in (GIVEN, IN_URL) for m in pattern.finditer(text)}
    return sorted(spans)


def rule_label(value: str, before: str, after: str = "") -> int | None:
    """1 for a sure secret, 0 for a sure false positive, None for what rules can't tell."""
    near = before[-24:]
    if after[:1] == "@" and URL_USER.search(before):
        return 0 if STAND_INS.search(value) else 1
    if STAND_INS.search(value) or UUID.fullmatch(value) or HARMLESS_WORDS.search(near) or value.strip("-+_/").replace("-", "").isdecimal():
        return 0
    if KNOWN_KEYS.fullmatch(value) or (CREDENTIAL_WORDS.search(near) and len(set(value)) >= 6 and not PLAIN_WORD.fullmatch(value)):
        return 1
    return None


@dataclass
class Forest:
    """A random forest of binary trees on numbers, each node an entry of flat arrays."""

    trees: list[tuple[np.ndarray, ...]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray, seed: int = 0) -> Forest:
        """Grow each tree on rows drawn with replacement, trying some features at every node."""
        rng = np.random.default_rng(seed)
        for _ in range(TREES):
            nodes: list[list[float]] = []
            waiting = [(rng.integers(0, len(y), len(y)), 0, -1, 0)]
            while waiting:
                rows, depth, parent, side = waiting.pop()
                at, share = len(nodes), float(y[rows].mean())
                nodes.append([-1, 0.0, -1, -1, share])
                if parent >= 0:
                    nodes[parent][2 + side] = at
                best = (share * (1 - share) * len(rows) - 1e-9, -1, 0.0)
                if depth < DEPTH and len(rows) >= 2 * LEAF and 0 < share < 1:
                    for f in rng.choice(x.shape[1], max(1, int(x.shape[1] ** 0.5)), replace=False):
                        values = x[rows, f]
                        for cut in np.unique(np.quantile(values, np.linspace(0.05, 0.95, 13))):
                            left = values <= cut
                            n = int(left.sum())
                            if LEAF <= n <= len(rows) - LEAF:
                                a, b = y[rows[left]].mean(), y[rows[~left]].mean()
                                best = min(best, (a * (1 - a) * n + b * (1 - b) * (len(rows) - n), int(f), float(cut)))
                if best[1] >= 0:
                    nodes[at][:2] = best[1:]
                    left = x[rows, best[1]] <= best[2]
                    waiting += [(rows[left], depth + 1, at, 0), (rows[~left], depth + 1, at, 1)]
            table = np.array(nodes)
            self.trees.append((table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4]))
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The mean share of class 1 in the leaves that each row reaches."""
        total = np.zeros(len(x))
        for feature, cut, left, right, share in self.trees:
            at = np.zeros(len(x), int)
            for _ in range(DEPTH):
                f = feature[at]
                go = np.where(x[np.arange(len(x)), np.maximum(f, 0)] <= cut[at], left[at], right[at])
                at = np.where(f >= 0, go, at)
            total += share[at]
        return total / max(1, len(self.trees))


def _kinds(value: str) -> np.ndarray:
    return np.array([0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value])


@dataclass
class SecretModel:
    """A forest, with the letter transitions and the dictionary that its features need."""

    words: frozenset[str]
    usual: dict[str, float]
    forest: Forest = field(default_factory=Forest)
    threshold: float = 0.5
    # Whether the rules decide what they can tell, and the forest only the rest.
    by_rules: bool = False

    def features(self, value: str, before: str, after: str, path: str) -> list[float]:
        """Length, characters and their transitions, dictionary coverage, neighbouring words and path."""
        kinds, lower = _kinds(value), value.lower()
        shares = np.bincount(kinds, minlength=4) / len(value)
        counts = np.array(list(Counter(value).values())) / len(value)
        pairs = [lower[i : i + 2] for i in range(len(lower) - 1)]
        covered = np.zeros(len(value), bool)
        for size in range(4, 13):
            for i in range(len(lower) - size + 1):
                if lower[i : i + size] in self.words:
                    covered[i : i + size] = True
        near = before[-24:]
        return [
            len(value), *shares, float((np.diff(kinds) != 0).mean()) if len(value) > 1 else 0.0, float(-(counts * np.log2(counts)).sum()),
            float(np.mean([self.usual.get(p, 0.0) for p in pairs])) if pairs else 0.0, float(covered.mean()),
            float(bool(re.fullmatch("[0-9a-f]+", lower))), float(bool(KNOWN_KEYS.fullmatch(value))), float(bool(STAND_INS.search(value))),
            float(bool(CREDENTIAL_WORDS.search(near))), float(bool(HARMLESS_WORDS.search(near))), float(near[-1:] in ("=", '"', "'", ":")),
            float(after[:1] in ('"', "'")), float(bool(TEST_PATHS.search(path))),
        ]

    def scores(self, findings: list[tuple[str, str, str, str]]) -> np.ndarray:
        """The probability that each finding is a secret."""
        if not findings:
            return np.empty(0)
        scores = self.forest.predict(np.array([self.features(*f) for f in findings]))
        if self.by_rules:
            sure = [rule_label(value, before, after) for value, before, after, _ in findings]
            scores = np.array([s if y is None else y for s, y in zip(scores, sure, strict=True)], float)
        return scores

    def secrets(self, text: str, path: str) -> list[tuple[int, int, float]]:
        """Start, end and score of each secret in a text; overlapping ones count as one."""
        spans = find(text)
        scores = self.scores([(text[a:b], text[max(0, a - BEFORE) : a], text[b : b + AFTER], path) for a, b in spans])
        found: list[tuple[int, int, float]] = []
        for (a, b), s in zip(spans, scores.tolist(), strict=True):
            if s < self.threshold:
                continue
            if found and a < found[-1][1]:
                start, end, score = found.pop()
                a, b, s = start, max(b, end), max(s, score)
            found.append((a, b, s))
        return found


def rule_labelled(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate in the texts of ``docs`` that the rules can label: its parts and ``label``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, where in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for a, b in find(text):
                    before, after = text[max(0, a - BEFORE) : a], text[b : b + AFTER]
                    label = rule_label(text[a:b], before, after)
                    if label is not None:
                        rows.append((text[a:b], before, after, where or "", label))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns[:4]), pa.array(columns[4], pa.int32())], names=["value", "before", "after", "path", "label"])

    return docs.where("text is not null").select(F.col("text").cast("string"), F.col(path).cast("string")).mapInArrow(run, f"{FINDING}, label int")


def train(findings: DataFrame, most: int = MOST_FINDINGS) -> SecretModel:
    """Train on distinct labelled findings, at most ``most``, half of each class if there are enough.

    With findings of one class only, or none, every candidate gets that class, or 1.
    """
    distinct = findings.where("label in (0, 1)").distinct()
    order = F.xxhash64("value", "before", "after", "path")
    rows = [r for y in (0, 1) for r in distinct.where(F.col("label") == y).orderBy(order, "value", "before", "after", "path").limit(most // 2).collect()]
    around = Counter(w for r in rows for w in re.findall(r"[^\W\d_]{4,12}", f"{r['before']} {r['after']}".lower()))
    pairs = Counter(w[i : i + 2] for w in around for i in range(len(w) - 1))
    top = max(pairs.values(), default=1)
    model = SecretModel(frozenset(w for w, _ in sorted(around.items(), key=lambda x: (-x[1], x[0]))[:DICTIONARY_WORDS]), {p: n / top for p, n in pairs.items()})
    y = np.array([r["label"] for r in rows], float)
    if len(set(y)) < 2:
        model.threshold = 0.0 if not len(y) or y[0] == 1 else 2.0
        return model
    model.forest.fit(np.array([model.features(r["value"], r["before"], r["after"], r["path"]) for r in rows]), y)
    return model


def train_by_rules(docs: DataFrame) -> SecretModel:
    """A model for texts without reviewed findings: rules decide the clear cases, and a forest trained on them the others."""
    model = train(rule_labelled(docs))
    model.by_rules = True
    return model


def scan(docs: DataFrame, model: SecretModel, key: str = "doc_id", path: str = "source") -> DataFrame:
    """Rows ``(key, start, end, score, value)``, one per secret, places counted in characters from 0.

    Null and empty texts have none.
    """
    rows = docs.select(F.col(key), F.col("text").cast("string"), F.col(path).cast("string"))
    schema = rows.select(F.col(key), F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(0.0).alias("score"), F.lit("").alias("value")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (i, a, b, score, text[a:b])
                for i, (text, where) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)) if text
                for a, b, score in model.secrets(text, where or "")
            ]
            of, start, end, score, value = list(zip(*found, strict=True)) or [[]] * 5
            columns = [batch.column(0).take(pa.array(of, pa.int64())), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(score, pa.float64()), pa.array(value, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)


def redact(docs: DataFrame, model: SecretModel, mark: str = "[SECRET]", path: str = "source") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mark``."""
    columns = docs.columns
    at, where = columns.index("text"), columns.index(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for i, (text, source) in enumerate(zip(texts, batch.column(where).to_pylist(), strict=True)):
                found = model.secrets(text, str(source or "")) if text else []
                if found:
                    # What lies between the secrets, joined once however many there are.
                    starts, ends = [a for a, _, _ in found], [b for _, b, _ in found]
                    texts[i] = mark.join(text[b:a] for b, a in zip([0, *ends], [*starts, len(text)], strict=True))
            arrays = list(batch.columns)
            arrays[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(arrays, names=columns)

    return docs.mapInArrow(run, docs.schema)


def find_secrets(spark, data_dir: str) -> DataFrame:
    """Every secret in the documents of a data folder, by a forest trained on their clear cases."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scan(docs, train_by_rules(docs))
