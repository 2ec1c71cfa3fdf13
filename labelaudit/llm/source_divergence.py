"""How far the vocabularies of a language's sources lie apart.

A first pass counts, exactly, in how many documents of its language each term
stands, and keeps those above a threshold. The kept terms become minimal perfect
hashes, in shards of bounded size, that also store their keys. A second pass has the
hashes at hand in every task: a term's place in its hash is its counter, so each
source has a dense array of counts, and a term that is no key is told by comparison.
The counts are then compared in blocks of terms, all sources of a language at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelaudit.llm.byte_bpe import PerfectHash
from labelaudit.llm.storage import run_folder, saved
from labelaudit.llm.words import row_slices, text_bytes

#: Documents of a language that a kept term stands in at least.
MIN_DOCUMENTS = 3
#: Terms listed for each source.
TOP_TERMS = 200

#: Terms of one perfect hash, and terms that tasks have at hand in one pass. Larger
#: vocabularies take several passes over the texts.
SHARD_TERMS = 1 << 17
TERMS_AT_ONCE = 1 << 21
#: Counters that a task keeps before it gives them out.
COUNTERS = 1 << 23
#: Cells (sources x terms) of one block in the comparison.
BLOCK_CELLS = 1 << 18
SLICE_BYTES = 8 << 20

SHARES = 1_000_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of terms: lower-case letters and everything beyond ASCII.
_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[97:123] = True
_IN_TERM[128:] = True


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.Array]]:
    """For some rows at a time: the first row, and for every term its row (from 0) and
    its number in an array of different terms."""
    raw, offsets = text_bytes(column)
    for first, last in row_slices(offsets, SLICE_BYTES):
        edges = offsets[first : last + 1] - offsets[first]
        data = _LOWER[raw[offsets[first] : offsets[last]]]
        inside = _IN_TERM[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = edges[:-1][edges[:-1] < len(data)]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        ends = np.append(np.cumsum(inside)[starts] - 1, inside.sum()).astype(np.int32)
        letters = pa.py_buffer(data[inside].tobytes())
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.tobytes()), letters])
        words = words.dictionary_encode()
        rows = np.searchsorted(edges, starts, side="right") - 1
        yield first, rows, words.indices.to_numpy().astype(np.int64), words.dictionary


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = column.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, term, documents)`` from ``(lang, text)``."""
    for batch in batches:
        lang_of, langs = _codes(batch.column(0))
        for first, rows, words, terms in _terms(batch.column(1)):
            if not len(words):
                continue
            held = np.unique(rows * len(terms) + words)
            keys, counts = np.unique(lang_of[first + held // len(terms)] * len(terms) + held % len(terms), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    langs.take(pa.array(keys // len(terms))),
                    terms.take(pa.array(keys % len(terms))).cast(pa.string()),
                    pa.array(counts),
                ],
                names=["lang", "term", "documents"],
            )


class StoredHash(PerfectHash):
    """A perfect hash as read back from its seeds and keys."""

    def __init__(self, seeds: list[int], keys: list[bytes]):
        self.size, self.buckets, self.seeds, self.keys = len(keys), len(seeds), seeds, keys


def _build_hash(group: pa.Table) -> pa.Table:
    """A row with the perfect hash of all terms of a language's shard."""
    built = PerfectHash([t.encode("utf-8") for t in group.column("term").to_pylist()])
    head = group.select(["lang", "shard", "shards"]).slice(0, 1)
    head = head.append_column("seeds", pa.array([built.seeds], pa.list_(pa.int64())))
    return head.append_column("terms", pa.array([built.keys], pa.list_(pa.binary())))


class Vocabulary:
    """The shards that one pass has at hand; a language's places are numbered through."""

    def __init__(self) -> None:
        self.size = 0
        self.langs: dict[str, tuple[int, dict[int, tuple[int, StoredHash]]]] = {}
        self.sizes: dict[str, int] = {}

    def add(self, lang: str, shard: int, shards: int, seeds: list[int], terms: list[bytes]) -> None:
        _, parts = self.langs.setdefault(lang, (shards, {}))
        parts[shard] = (self.sizes.get(lang, 0), StoredHash(seeds, terms))
        self.sizes[lang] = self.sizes.get(lang, 0) + len(terms)
        self.size += len(terms)

    def places(self, lang: str, terms: list[bytes]) -> list[int]:
        """Each term's counter, or -1."""
        if lang not in self.langs:
            return [-1] * len(terms)
        shards, parts = self.langs[lang]
        out = []
        for term in terms:
            base, known = parts.get(zlib.crc32(term) % shards, (0, None))
            place = -1 if known is None else known.place(term)
            out.append(-1 if place < 0 else base + place)
        return out

    def rows(self, lang: str, source: str, counts: np.ndarray) -> pa.RecordBatch:
        """The counters above 0 as ``(lang, source, shard, place, n)``."""
        parts = sorted((base, shard) for shard, (base, _) in self.langs[lang][1].items())
        bases, shards = np.array([p[0] for p in parts]), np.array([p[1] for p in parts])
        found = np.flatnonzero(counts)
        part = np.searchsorted(bases, found, side="right") - 1
        columns = [pa.array(shards[part]), pa.array(found - bases[part]), pa.array(counts[found])]
        named = [pa.array([v] * len(found), pa.string()) for v in (lang, source)]
        return pa.RecordBatch.from_arrays([*named, *columns], names=["lang", "source", "shard", "place", "n"])


def _counted(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(lang, source, shard, place, n)``: occurrences, partly summed."""
    at_hand = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = at_hand.value
        counters: dict[tuple[str, str], np.ndarray] = {}
        used = 0
        for batch in batches:
            lang_of, langs = _codes(batch.column(0))
            source_of, sources = _codes(batch.column(1))
            group_of = lang_of * len(sources) + source_of
            for first, rows, words, terms in _terms(batch.column(2)):
                if not len(words):
                    continue
                keys, counts = np.unique(group_of[first + rows] * len(terms) + words, return_counts=True)
                groups, words = keys // len(terms), keys % len(terms)
                group_langs = groups // len(sources)
                for lang_code in np.unique(group_langs).tolist():
                    lang = langs[lang_code].as_py()
                    own = group_langs == lang_code
                    different = np.unique(words[own])
                    place_of = np.full(len(terms), -1)
                    place_of[different] = vocabulary.places(lang, terms.take(pa.array(different)).to_pylist())
                    for group in np.unique(groups[own]).tolist():
                        key = (lang, sources[group % len(sources)].as_py())
                        mine = groups == group
                        places = place_of[words[mine]]
                        known = places >= 0
                        if not known.any():
                            continue
                        if key not in counters:
                            size = vocabulary.sizes[lang]
                            if used and used + size > COUNTERS:
                                yield from (vocabulary.rows(*k, c) for k, c in counters.items())
                                counters, used = {}, 0
                            counters[key] = np.zeros(size, dtype=np.int64)
                            used += size
                        counters[key][places[known]] += counts[mine][known]
        yield from (vocabulary.rows(*k, c) for k, c in counters.items())

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, shard long, place long, n long"
    )


def term_shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(SHARES * counts / totals)``, exact for totals up to 2.9e14."""
    first, second = 31_250, SHARES // 31_250
    scaled = counts * first
    return 1 + scaled // totals * second + scaled % totals * second // totals


def _compared(top: int):
    """Compare all sources of a language over a block of terms."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
            entries = row["entries"] or []
            number, place, n = (np.array([e[c] for e in entries], dtype=np.int64) for c in ("number", "place", "n"))
            places, column = np.unique(place, return_inverse=True)
            totals = np.array(row["totals"], dtype=np.int64)
            counts = np.zeros((len(totals), len(places)), dtype=np.int64)
            counts[number, column] = n
            kept = max(row["terms"], 1)
            own = term_shares(counts + 1, totals[:, None] + kept)
            whole = term_shares(counts.sum(axis=0) + 1, totals.sum() + kept)

            def rows(source: int, part: str, items: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
                fixed = [pa.array([v] * len(items), t) for v, t in ((row["lang"], pa.string()), (source, pa.int32()), (part, pa.string()))]
                shard = pa.array([row["shard"]] * len(items), pa.int64())
                return pa.RecordBatch.from_arrays(
                    [*fixed, shard, pa.array(items), pa.array(values)],
                    names=["lang", "number", "part", "shard", "item", "value"],
                )

            for source, shares in enumerate(own):
                apart = ((shares - own) ** 2 // own).sum(axis=1)
                others = np.flatnonzero(np.arange(len(own)) != source)
                yield rows(source, "pair", others, apart[others])
                typical = np.flatnonzero((counts[source] > 0) & (shares > whole))
                values = (shares[typical] - whole[typical]) ** 2 // whole[typical]
                if len(values) > top:
                    # Terms below the block's own last place can't be listed; ties can.
                    listed = values >= np.partition(values, -top)[-top]
                    typical, values = typical[listed], values[listed]
                yield rows(source, "term", places[typical], values)

    return compare


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` from ``docs (text, lang, source)``.

    Terms are runs of letters and characters beyond ASCII, A-Z lower-cased; kept ones
    stand in ``min_documents`` rows of their language. Each kept term has in each
    source, and in the language, a share of all kept terms' occurrences in parts per
    billion, smoothed by one occurrence. Two shares p and q differ by
    ``floor((p - q)**2 / q)``. Part ``pair`` ranks for each source the language's other
    sources by the sum of these differences over all kept terms. Part ``term`` ranks
    the ``top`` terms that the source has more of than the language. Ties go by item.

    Nulls count as empty strings, each row as a document, and sources without any term
    are compared too. Other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "source_divergence")
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = (
        docs.select("lang", "text")
        .mapInArrow(_document_counts, "lang string, term string, documents long")
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .select("lang", "term")
    )
    kept = saved(kept, folder, "kept")
    sizes = saved(kept.groupBy("lang").agg(F.count("*").alias("terms")), folder, "sizes")
    shards = F.ceil(F.col("terms") / SHARD_TERMS)
    hashes = saved(
        kept.join(sizes, "lang")
        .select("lang", "term", shards.alias("shards"), (F.crc32(F.col("term").cast("binary")) % shards).alias("shard"))
        .groupBy("lang", "shard")
        .applyInArrow(_build_hash, "lang string, shard long, shards long, seeds array<long>, terms array<binary>"),
        folder,
        "hashes",
    )
    counts = _occurrences(docs, hashes, folder)

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    order = Window.partitionBy("lang").orderBy("source")
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    groups = groups.select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"))
    groups = saved(groups.withColumn("number", F.row_number().over(order) - 1), folder, "groups")
    langs = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("number", "total"))).alias("groups"))
    langs = langs.join(sizes, "lang", "left").select(
        "lang", F.coalesce("terms", F.lit(0)).alias("terms"), F.col("groups.total").alias("totals")
    )
    langs = saved(langs, folder, "langs")

    width = F.greatest(F.lit(1), F.floor(F.lit(BLOCK_CELLS) / F.size("totals")))
    blocks = (
        counts.join(groups.select("lang", "source", "number"), ["lang", "source"])
        .join(langs.select("lang", width.alias("width")), "lang")
        .groupBy("lang", "shard", F.floor(F.col("place") / F.col("width")).alias("block"))
        .agg(F.collect_list(F.struct("number", "place", "n")).alias("entries"))
        .join(langs, "lang")
        .select("lang", "shard", "entries", "terms", "totals")
    )
    # Sources of languages without kept terms are equally far apart.
    bare = langs.where("terms = 0").select("lang", F.lit(0).cast("long").alias("shard"), F.lit(None).alias("entries"), "terms", "totals")
    compared = saved(
        blocks.unionByName(bare).mapInArrow(
            _compared(top), "lang string, number int, part string, shard long, item long, value long"
        ),
        folder,
        "compared",
    )
    return _ranked(compared, groups, hashes, top)


def _occurrences(docs: DataFrame, hashes: DataFrame, folder: str) -> DataFrame:
    """Count with as many shards at a time as tasks can hold."""
    passes: list[DataFrame] = []
    vocabulary = Vocabulary()

    def count() -> None:
        found = _counted(docs, vocabulary).groupBy("lang", "source", "shard", "place").agg(F.sum("n").alias("n"))
        passes.append(saved(found, folder, f"counts-{len(passes)}"))

    for row in hashes.toLocalIterator():
        if vocabulary.size and vocabulary.size + len(row["terms"]) > TERMS_AT_ONCE:
            count()
            vocabulary = Vocabulary()
        vocabulary.add(row["lang"], row["shard"], row["shards"], row["seeds"], [bytes(t) for t in row["terms"]])
    count()
    counts = passes[0]
    for more in passes[1:]:
        counts = counts.unionByName(more)
    return counts


def _ranked(compared: DataFrame, groups: DataFrame, hashes: DataFrame, top: int) -> DataFrame:
    names = groups.select("lang", "number", "source")
    pairs = compared.where("part = 'pair'").groupBy("lang", "number", "item").agg(F.sum("value").alias("value"))
    other = names.select("lang", F.col("number").cast("long").alias("item"), F.col("source").alias("name"))
    pairs = pairs.join(other, ["lang", "item"]).select("lang", "number", F.lit("pair").alias("part"), F.col("name").alias("item"), "value")
    terms = hashes.select("lang", "shard", F.posexplode("terms").alias("place", "term"))
    terms = terms.select("lang", "shard", F.col("place").cast("long").alias("item"), F.col("term").cast("string").alias("name"))
    typical = compared.where("part = 'term'").join(terms, ["lang", "shard", "item"])
    typical = typical.select("lang", "number", "part", F.col("name").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "number").orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", rank).unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top))
    return ranked.join(names, ["lang", "number"]).select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabularies of all sources of ``documents`` compared."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
