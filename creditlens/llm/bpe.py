"""Byte-level BPE encoding and decoding with a public vocabulary file.

Texts are cut before every space that a visible character follows, which is always a
boundary of the vocabulary's split pattern, so each piece is encoded on its own and its
ids are remembered.  New pieces are encoded many at a time: a contiguous array holds each
word's parts and a second one the merge ranks of adjacent parts; every step finds each
word's smallest rank, deletes that boundary and refreshes the two ranks beside it.  Words
over ``LONG_WORD`` bytes use a heap instead, which gives the same merges.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"
LONG_WORD = 64
NO_MERGE = np.int32(2**31 - 1)
# Pieces remembered in one Python worker (about 200 bytes each).
REMEMBERED = 500_000
# Bytes of text encoded together, which bounds the memory of one step.
STEP_BYTES = 8_000_000

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CUT = re.compile(r" (?=\S)")


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; ``path`` defaults to the one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, extra = [], 256
    for byte in range(256):
        letters.append(chr(byte if byte in printable else extra))
        extra += byte not in printable
    return letters


class Encoder:
    """Encodes and decodes with one vocabulary; ids equal those of the tokenizers library."""

    def __init__(self, vocabulary: str) -> None:
        data = json.loads(vocabulary)
        letters = _byte_letters()
        byte_of = {letter: byte for byte, letter in enumerate(letters)}
        ids = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in ids.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.decimal = [str(i) for i in range(size)]
        self.byte_ids = np.array([ids[letter] for letter in letters], dtype=np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        keys = np.array([(ids[a] << 20) | ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int32)
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.known_first: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of adjacent parts, ``NO_MERGE`` where there is none."""
        keys = (left.astype(np.int64) << 20) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_MERGE)

    def _short(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids, as little-endian 32-bit integers, of words of 1 to ``width`` bytes."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        parts = np.full((len(words), width), -1, dtype=np.int32)
        parts[np.arange(width) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        row = np.arange(len(words))
        out: list[bytes] = [b""] * len(words)
        while True:
            n = len(row)
            each = np.arange(n)
            least = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(n, np.int64)
            rank = ranks[each, least] if ranks.shape[1] else np.full(n, NO_MERGE)
            ended = rank == NO_MERGE
            done = parts[ended]
            data, size = done.tobytes(), 4 * done.shape[1]
            for k, (i, n_ids) in enumerate(zip(row[ended].tolist(), (done >= 0).sum(axis=1).tolist(), strict=True)):
                out[i] = data[k * size : k * size + 4 * n_ids]
            if ended.all():
                return out
            going = ~ended
            parts, ranks, row, least, rank = parts[going], ranks[going], row[going], least[going], rank[going]
            n, w = parts.shape
            each = np.arange(n)
            parts[each, least] = self.merged[rank]
            parts = parts[np.arange(w) != least[:, None] + 1].reshape(n, w - 1)
            ranks = ranks[np.arange(w - 1) != least[:, None]].reshape(n, w - 2)
            for at in (least - 1, least):
                i = np.flatnonzero((at >= 0) & (at < w - 2))
                ranks[i, at[i]] = self.ranks(parts[i, at[i]], parts[i, at[i] + 1])

    def _long(self, word: bytes) -> bytes:
        """Ids of one long word: the same merges, found through a heap of adjacent pairs."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        first = self.ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if j < 0 or ids[i] != a or ids[j] != b:
                continue
            ids[i], ids[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0:
                    r = int(self.ranks(np.array([ids[k]]), np.array([ids[after[k]]]))[0])
                    if r != NO_MERGE:
                        heapq.heappush(heap, (r, k, ids[k], ids[after[k]]))
        return np.array([i for i in ids if i >= 0], dtype=np.int32).tobytes()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word of the split pattern, in the order given."""
        out: list[bytes] = [b""] * len(words)
        classes: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            n = len(word)
            classes.setdefault(0 if n > LONG_WORD else 8 if n <= 8 else 12 if n <= 12 else 20 if n <= 20 else LONG_WORD, []).append(i)
        for width, members in classes.items():
            found = self._short([words[i] for i in members], width) if width else [self._long(words[i]) for i in members]
            for i, ids in zip(members, found, strict=True):
                out[i] = ids
        return out

    def _learn(self, pieces: set[str], known: dict[str, bytes], lead: str) -> None:
        """Encode new pieces; ``lead`` is the space that stood before them, or nothing."""
        plain = [p for p in pieces if p.isalpha()]
        mixed = {p: WORDS.findall(lead + p) for p in pieces.difference(plain)}
        # Pieces often differ in punctuation only, so each of their words is encoded once.
        words = list({lead + p for p in plain}.union(*mixed.values()))
        ids = dict(zip(words, self.encode_words([w.encode("utf-8", "replace") for w in words]), strict=True))
        known.update((p, ids[lead + p]) for p in plain)
        known.update((p, b"".join(map(ids.__getitem__, own))) for p, own in mixed.items())

    def _ids(self, pieces: list[str], known: dict[str, bytes], lead: str) -> list[bytes]:
        """The ids of each piece, learnt where they aren't known."""
        found = list(map(known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn({pieces[i] for i in new}, known, lead)
        for i in new:
            found[i] = known[pieces[i]]
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as arrays of 32-bit integers.

        Texts are cut at spaces and every different piece is looked up once; then the ids of
        all pieces are put together by their places.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.known_first) > REMEMBERED // 4:
            self.known_first.clear()
        if not texts:
            return []
        lists = pc.split_pattern(pa.array([t.encode("utf-8", "replace") for t in texts], pa.large_binary()).cast(pa.large_string()), " ")
        ends = lists.offsets.to_numpy()[1:]
        starts = ends - pc.list_value_length(lists).to_numpy()
        coded = lists.flatten().dictionary_encode()
        codes, pieces = coded.indices.to_numpy(), coded.dictionary
        # Pieces that are empty or start with white space belong to longer runs of it, which are cut elsewhere.
        inner = np.ones(len(codes), bool)
        inner[starts] = False
        spaced = pc.or_(pc.equal(pieces, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(pieces, 0, 1))).to_numpy(zero_copy_only=False)
        apart = np.bitwise_or.reduceat(spaced[codes] & inner, starts)
        for special in self.special:
            apart |= np.fromiter((special in t for t in texts), bool, len(texts))
        inner &= ~np.repeat(apart, ends - starts)

        used = np.zeros(len(pieces), bool)
        used[codes[inner]] = True
        place = (np.cumsum(used) - 1)[codes]
        place[starts] = used.sum() + np.arange(len(texts))
        found = self._ids(pieces.filter(pa.array(used)).to_pylist(), self.known, " ") + self._ids(pieces.take(pa.array(codes[starts])).to_pylist(), self.known_first, "")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(sizes) - sizes
        flat = np.frombuffer(b"".join(found), "<i4")
        chosen = inner
        chosen[starts] = ~apart
        place = place[chosen]
        counts = sizes[place]
        after = np.cumsum(counts)
        ids = flat[np.repeat(begins[place] - after + counts, counts) + np.arange(counts.sum())]
        bounds = np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(chosen)])[np.append(starts, len(codes))]].tolist()
        others = iter(self._encode_apart([t for t, a in zip(texts, apart.tolist(), strict=True) if a]))
        return [next(others) if a else ids[low:high] for a, low, high in zip(apart.tolist(), bounds, bounds[1:], strict=False)]

    def _encode_apart(self, texts: list[str]) -> list[np.ndarray]:
        """``encode`` for texts with special tokens or runs of white space."""
        parts: list[list[str] | int] = []
        ends = []
        for text in texts:
            runs = self.split_special.split(text) if self.split_special and any(s in text for s in self.special) else [text]
            for run in runs:
                if run in self.special:
                    parts.append(self.special[run])
                elif run:
                    parts.append(run.split(" "))
            ends.append(len(parts))
        self._learn({p[0] for p in parts if not isinstance(p, int)}.difference(self.known_first), self.known_first, "")
        found: list[bytes | None] = []
        waiting, new = [], set()
        for k, part in enumerate(parts):
            if isinstance(part, int):
                found.append(part.to_bytes(4, "little"))
                continue
            first, rest = part[0], part[1:]
            ids = list(map(self.known.get, rest))
            if None in ids:
                fresh = {p for p, x in zip(rest, ids, strict=True) if x is None}
                if any(not p or p[0].isspace() for p in fresh):
                    first, *rest = CUT.split(" ".join(part))
                    fresh = set(rest).difference(self.known)
                    if first not in self.known_first:
                        self._learn({first}, self.known_first, "")
                new |= fresh
                waiting.append((k, first, rest))
                found.append(None)
            else:
                found.append(self.known_first[first] + b"".join(ids))
        self._learn(new, self.known, " ")
        for k, first, rest in waiting:
            found[k] = self.known_first[first] + b"".join(map(self.known.__getitem__, rest))
        return [np.frombuffer(b"".join(found[a:b]), "<i4") for a, b in zip([0, *ends], ends, strict=False)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


_encoders: dict[str, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """One encoder per vocabulary and Python worker, so that pieces stay known between tasks."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def text_steps(texts: pa.Array, size: int = STEP_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``size`` bytes, each with the place of its first; null is empty."""
    before = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), len(texts)]
    for low, high in zip(cuts, cuts[1:], strict=False):
        if low < high:
            yield low, texts.slice(low, high - low).fill_null("").to_pylist()


def encode_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Rows ``(key, ids array<int>)`` of every text; a null text has no ids."""
    content = read_vocabulary(vocabulary)
    rows = docs.select(F.col(key), F.col(text).cast("string"))
    schema = rows.select(F.col(key), F.array(F.lit(0)).alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(content)
        for batch in batches:
            for at, texts in text_steps(batch.column(1)):
                ids = bpe.encode(texts)
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                values = pa.array(np.concatenate(ids), pa.int32())
                lists = pa.ListArray.from_arrays(pa.array(offsets), values)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), lists], names=[key, "ids"])

    return rows.mapInArrow(run, schema)


def round_trip(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Encode every whole text, decode the ids again and return digests of both.

    Rows ``(key, n_tokens, ids_sha256, decoded_sha256, exact)``: hashes are lower-case hex,
    of the decimal ids joined by commas and of the decoded text in UTF-8; ``exact`` says
    that decoding gave the text back.  A null text counts as empty.
    """
    content = read_vocabulary(vocabulary)
    rows = docs.select(F.col(key), F.col(text).cast("string"))
    schema = rows.select(
        F.col(key), F.lit(0).cast("long").alias("n_tokens"), F.lit("").alias("ids_sha256"),
        F.lit("").alias("decoded_sha256"), F.lit(True).alias("exact"),
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(content)
        for batch in batches:
            for at, texts in text_steps(batch.column(1)):
                counts, ids_hash, text_hash, exact = [], [], [], []
                for text_, ids in zip(texts, bpe.encode(texts), strict=True):
                    decoded = bpe.decode(ids)
                    counts.append(len(ids))
                    ids_hash.append(hashlib.sha256(",".join(map(bpe.decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                    text_hash.append(hashlib.sha256(decoded.encode()).hexdigest())
                    exact.append(decoded == text_)
                columns = [batch.column(0).slice(at, len(texts)), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string()), pa.array(exact, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)


def round_trip_table(spark, data_dir: str) -> DataFrame:
    """``round_trip`` over the documents of a data folder."""
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"))
