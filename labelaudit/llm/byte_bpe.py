"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. Most pre-tokens are vocabulary entries as they
stand: a minimal perfect hash finds these with one probe. The others are merged
from single bytes, with a heap of candidate merges over a linked list. Each
task remembers the pre-tokens it has seen lately, since few of them make up
most of any text.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import sys
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelaudit.llm.words import row_slices, span_hashes, text_bytes

#: The split pattern that both rank vocabularies were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The letters after an apostrophe that make a pre-token with it.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

#: Pre-tokens that one task remembers, and the longest that it does.
REMEMBERED = 200_000
REMEMBERED_BYTES = 64
#: Pre-tokens compared with their stand-ins at a time.
COMPARED = 1 << 18


OTHER, LETTER, NUMBER, SPACE = range(4)


def character_classes() -> np.ndarray:
    """For every code point the class that the split pattern sees."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1))))
    classes = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            classes[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    return classes


def pre_token_starts(text: bytes, edges: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of some texts start, as byte places.

    ``text`` holds the texts one after another, ``edges`` where each starts and
    the last ends. The result is what ``SPLIT_PATTERN`` finds in each text, got
    from the classes of neighbouring characters for all texts at once.
    """
    codes = np.frombuffer(text.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    if not len(codes):
        return np.zeros(0, dtype=np.int64)
    raw = np.frombuffer(text, dtype=np.uint8)
    place = np.flatnonzero((raw & 0xC0) != 0x80)
    kind = classes[codes]
    first = np.zeros(len(codes) + 1, dtype=bool)
    first[np.searchsorted(place, edges)] = True
    first[[0, -1]] = True
    starts = first.copy()
    starts[1:-1] |= kind[1:] != kind[:-1]
    # Of white space before a word the last character stands apart, and a blank
    # joins the word.
    space = kind == SPACE
    before_word = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:-1])
    starts[before_word] = True
    starts[before_word[codes[before_word] == 32] + 1] = False
    for quote in np.flatnonzero((codes == 39) & starts[:-1]).tolist():
        for ending in ENDINGS:
            stop = quote + 1 + len(ending)
            if (
                stop <= len(codes)
                and not first[quote + 1 : stop].any()
                and codes[quote + 1 : stop].tolist() == list(map(ord, ending))
            ):
                starts[quote + 1] = False
                starts[stop] = True
                break
    return place[starts[:-1]]


class PerfectHash:
    """A minimal perfect hash of byte strings: ``n`` keys on ``n`` places.

    Keys are dealt to buckets; each bucket, largest first, gets the first seed
    that sends its keys to free places. A bucket with one key stores the place
    itself, as ``-place - 1``.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 2)
        self.seeds = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.size
        members: dict[int, list[bytes]] = {}
        for key in keys:
            members.setdefault(xxhash.xxh3_64_intdigest(key) % self.buckets, []).append(key)
        free = self.size
        for bucket, group in sorted(members.items(), key=lambda x: -len(x[1])):
            if len(group) == 1:
                while self.keys[free - 1] is not None:
                    free -= 1
                self.seeds[bucket] = -free
                self.keys[free - 1] = group[0]
                continue
            seed = 1
            while True:
                places = {xxhash.xxh3_64_intdigest(k, seed) % self.size for k in group}
                if len(places) == len(group) and all(self.keys[p] is None for p in places):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for k in group:
                self.keys[xxhash.xxh3_64_intdigest(k, seed) % self.size] = k

    def place(self, key: bytes) -> int:
        """The place of ``key``, or -1 if it is not among the keys."""
        if not self.size:
            return -1
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.buckets]
        at = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size
        return at if self.keys[at] == key else -1


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings and ids of a ``.tiktoken`` rank file or a byte-level BPE
    ``.json``, without special tokens: in a text these are ordinary text."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        special = {t["content"] for t in content.get("added_tokens", [])}
        # Such files write each byte as a printable character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = content["model"]["vocab"].items()
        return {bytes(byte_of[c] for c in k): v for k, v in vocabulary if k not in special}
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings with ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash(list(ranks))
        self.id_at = [ranks[k] for k in self.whole.keys]
        self.bytes_of = {v: k for k, v in ranks.items()}
        self.classes = character_classes()
        size = max(ranks.values(), default=-1) + 1
        self.lengths = np.zeros(size, dtype=np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.joined = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(size)), dtype=np.uint8)

    def merge(self, piece: bytes) -> list[int]:
        """Merge single bytes, always the pair of the lowest rank, leftmost
        first."""
        rank_of, n = self.ranks.get, len(piece)
        end = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        # The rank of the pair that starts at each part, -1 for none. A heap
        # entry is rank * n + start; it has expired where the rank is another.
        pair = [rank_of(piece[i : i + 2], -1) for i in range(n - 1)]
        pair.append(-1)
        heap = [r * n + i for i, r in enumerate(pair) if r >= 0]
        heapq.heapify(heap)
        while heap:
            rank, i = divmod(heapq.heappop(heap), n)
            if pair[i] != rank:
                continue
            j = end[i]
            k = end[i] = end[j]
            pair[i] = pair[j] = -1
            if k < n:
                before[k] = i
                pair[i] = r = rank_of(piece[i : end[k]], -1)
                if r >= 0:
                    heapq.heappush(heap, r * n + i)
            if (h := before[i]) >= 0:
                pair[h] = r = rank_of(piece[h:k], -1)
                if r >= 0:
                    heapq.heappush(heap, r * n + h)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def encode_piece(self, piece: bytes) -> list[int]:
        at = self.whole.place(piece)
        return [self.id_at[at]] if at >= 0 else self.merge(piece)

    def encoder(self) -> Callable[[bytes, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """A function from texts (see ``pre_token_starts``) to all their ids and
        where each text's ids end. It remembers pre-tokens from call to call."""
        recent: dict[bytes, list[int]] = {}
        older: dict[bytes, list[int]] = {}

        def ids_of(piece: bytes) -> list[int]:
            nonlocal recent, older
            ids = recent.get(piece)
            if ids is None:
                ids = older.get(piece) or self.encode_piece(piece)
                if len(piece) <= REMEMBERED_BYTES:
                    if len(recent) >= REMEMBERED:
                        recent, older = {}, recent
                    recent[piece] = ids
            return ids

        def encode(text: bytes, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            starts = pre_token_starts(text, edges, self.classes)
            ends = np.append(starts[1:], len(text))[: len(starts)]
            raw = np.frombuffer(text, dtype=np.uint8)
            _, sample, which = np.unique(span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
            if not stand_for_all(raw, starts, ends, sample, which):
                sample = which = np.arange(len(starts))
            pieces = [ids_of(text[a:b]) for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
            sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
            flat = np.fromiter(chain.from_iterable(pieces), dtype=np.int32, count=sizes.sum())
            counts = np.append(0, np.cumsum(sizes[which]))
            return gather(flat, np.cumsum(sizes) - sizes, sizes, which), counts[np.searchsorted(starts, edges)]

        return encode

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.joined, np.cumsum(self.lengths) - self.lengths, self.lengths, ids).tobytes()


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[k]:starts[k] + sizes[k]]`` for each k in
    ``which``, one after another."""
    taken = sizes[which]
    begins = np.cumsum(taken) - taken
    return values[np.arange(taken.sum()) + np.repeat(starts[which] - begins, taken)]


def stand_for_all(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, sample: np.ndarray, which: np.ndarray) -> bool:
    """Whether every pre-token has the bytes of the one that stands for it, which
    equal hashes do not prove. Pre-tokens leave no gaps, so their stand-ins one after
    another must be the text itself."""
    sizes = ends - starts
    if (sizes != sizes[sample][which]).any():
        return False
    for at in range(0, len(starts), COMPARED):
        last = min(at + COMPARED, len(starts)) - 1
        if not np.array_equal(gather(raw, starts[sample], sizes[sample], which[at : last + 1]), raw[starts[at] : ends[last]]):
            return False
    return True


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row: the token ids of the whole text
    and the bytes that they decode to. Null and empty texts have no ids. The
    file ``vocabulary`` is read on the driver."""
    bpe = ByteBpe(read_ranks(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = bpe.encoder()
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            for first, last in row_slices(offsets):
                text = raw[offsets[first] : offsets[last]].tobytes()
                ids, ends = encoded(text, offsets[first : last + 1] - offsets[first])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                        pa.array([bpe.decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.binary()),
                    ],
                    names=["doc_id", "ids", "decoded"],
                )

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, decoded binary")


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded bytes over the whole
    ``documents`` table. ``vocabulary`` defaults to the multilingual ranks in
    the folder that ``TOKENIZER_DIR`` names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
