"""Operators on documents against plain Python versions, over small made-up
rows: nulls, empty, blank and long texts, ties, repeated rows and extra
columns."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import tempfile
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers

from labelaudit.llm import byte_bpe, near_duplicates
from labelaudit.llm.byte_bpe import SPLIT_PATTERN, PerfectHash, encode_texts
from labelaudit.llm.exact_duplicates import DigestIndex
from labelaudit.llm.licenses import license_templates, scan_licenses
from labelaudit.llm.near_duplicates import near_duplicate_groups, similar_links
from labelaudit.llm.packing import pack_documents, plan_sequences
from labelaudit.llm.stages import keep_one_of_similar
from labelaudit.llm.words import WHITE_SPACE, word_slices

SCHEMA = "doc_id long, text string, row string, score string, digest string"


def _words(n, seed):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def _rows():
    base = _words(300, 1)
    texts = [None, "", " \t\n", "one", "One  two", "one\ntwo", "a b c d e", " ".join(base), " ".join(base), "日本 é 'll x"]
    for seed in range(12):
        changed = base.copy()
        for at in np.random.default_rng(seed).integers(0, 300, seed):
            changed[at] = "new"
        texts.append(" ".join(changed).upper() if seed % 2 else " ".join(changed))
    texts.append("word " * 30000 + "All rights reserved.")
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    return [*rows, rows[4], (3, "other text"), (None, "one"), (None, None)]


@pytest.fixture(scope="module")
def rows():
    return [(r + ("x", "y", "z"))[:5] for r in _rows()]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_end_where_texts_end():
    column = pa.array(["a b", None, "b", "", "B  c"])
    words = next(word_slices(column, WHITE_SPACE))
    assert np.diff(words.bounds).tolist() == [2, 0, 1, 0, 2]
    assert words.hashes[1] == words.hashes[2] == words.hashes[3]


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_shingles", [near_duplicates.BLOCK_SHINGLES, 400])
def test_near_duplicates_equal_brute_force(docs, rows, monkeypatch, block_shingles):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    rows = [r for r in rows if r[0] is not None]
    sets = [_shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    expected = sorted((r[0], len(s), smallest[g], r[0] == smallest[g]) for r, s, g in zip(rows, sets, group))
    found = near_duplicate_groups(docs).where("doc_id is not null").collect()
    assert sorted(map(tuple, found)) == expected


def test_the_pipeline_step_drops_texts_of_similarity_over_80_percent(spark):
    texts = []
    for i in range(30):
        words = [f"t{i}w{j}" for j in range(300)]
        texts.append(" ".join(words))
        for at in range(20, 260, 40):  # six words: 266 of 326 shingles are shared
            words[at] = "new"
        texts.append(" ".join(words))
    folder = tempfile.mkdtemp(prefix="similar-") + "/docs"
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(folder)
    docs = spark.read.parquet(folder)
    kept = [r["doc_id"] // 2 for r in keep_one_of_similar(spark, docs, folder).collect()]
    assert sorted(kept) == list(range(30))
    assert near_duplicate_groups(docs).where("kept").count() == 60


def test_blocks_of_a_family_find_the_same_links():
    sets = [np.unique(np.random.default_rng(i % 3).integers(0, 900, 200 + i)).astype(np.uint64) for i in range(9)]
    bounds = np.append(0, np.cumsum([len(s) for s in sets]))
    whole = similar_links(bounds, np.concatenate(sets))
    assert whole.tolist() == [0, 1, 2] * 3
    across = similar_links(bounds, np.concatenate(sets), np.array([0, 0, 0, 1, 1, 1, 1, 1, 1]))
    assert across.tolist() == whole.tolist()


def test_exact_duplicates_and_a_second_batch(spark, docs, rows):
    folder = tempfile.mkdtemp(prefix="digests-")
    index = DigestIndex(spark, folder + "/index", buckets=4)
    found = index.deduplicate(docs, folder + "/first").where("doc_id is not null").collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0D]", "", text or "")].append((doc_id is None, -len(text or ""), doc_id))
    expected = []
    for text, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(members), i == keep, digest) for _, _, i in members if i is not None]
    assert sorted(map(tuple, found)) == sorted(expected)

    again = DigestIndex(spark, folder + "/index", buckets=4)
    later = spark.createDataFrame([(900, "o n e"), (901, "unseen"), (902, "un seen")], "doc_id long, text string")
    judged = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in again.deduplicate(later, folder + "/second").collect()}
    assert judged == {900: (3, False), 901: (902, False), 902: (902, True)}
    assert again.entries().count() == len(groups) + 1


def test_phrases_and_license_texts(spark, docs, rows):
    found = {(r["doc_id"], r["n_words"]): r["spans"] for r in scan_licenses(docs).collect()}
    assert len(found) == len({(r[0], r[1]) for r in rows})
    assert [s["first_word"] for s in found[22, 30003]] == [30000]
    mit = max((text for label, text, _ in license_templates() if label == "mit"), key=len)
    edited = "Intro words. " + mit.replace("free of charge", "entirely free of any charge").replace("merge, ", "")
    texts = [(1, edited), (2, "CC BY cc-by, general public  License"), (3, "general public"), (4, mit[:200])]
    spans = {r["doc_id"]: r["spans"] for r in scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [(s["label"], s["whole"]) for s in spans[1]] == [("mit", False)] and spans[1][0]["coverage"] > 0.9
    assert sorted((s["label"], s["first_word"]) for s in spans[2]) == [("cc-by", 0), ("cc-by", 2), ("gpl", 4)]
    assert spans[3] == [] and spans[4] == []


def test_interrupted_license_texts_are_one_span(spark):
    mit = max((text for label, text, _ in license_templates() if label == "mit"), key=len).split()
    half, header = len(mit) // 2, "page 2 of 7 all about us ".split()
    texts = [[*mit[:half], *header, *mit[half:]], [*mit[:half], *header * 20, *mit[half:]], [*mit, *mit], mit[: half + 9] * 2]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = {r["doc_id"]: [s["label"] for s in r["spans"]] for r in scan_licenses(docs).collect()}
    assert spans == {0: ["mit"], 1: [], 2: ["mit", "mit"], 3: []}


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_equals_the_rank_library(docs, rows):
    path = _vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = sorted((str(r[0]), library.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in rows)
    found = [(str(r["doc_id"]), r["ids"], bytes(r["decoded"])) for r in encode_texts(docs, path).collect()]
    assert sorted(found) == expected


def test_pre_tokens_with_equal_hashes_keep_their_own_ids(monkeypatch):
    with open(_vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        bpe = byte_bpe.ByteBpe({base64.b64decode(a): int(b) for a, b in map(bytes.split, f)})
    text = "one two six one, seventeen é 日本 ten".encode()
    edges = np.array([0, 7, len(text)])
    expected = [x.tolist() for x in bpe.encoder()(text, edges)]
    monkeypatch.setattr(byte_bpe, "span_hashes", lambda data, starts, ends: (ends - starts).astype(np.uint64) % 3)
    assert [x.tolist() for x in bpe.encoder()(text, edges)] == expected
    assert bpe.decode(np.array(expected[0])) == text


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(1000)]
    places = PerfectHash(keys)
    assert sorted(map(places.place, keys)) == list(range(1000)) and places.place(b"other") == -1


def test_packing_places_every_token_once(docs, rows):
    path = _vocabulary("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    library.encode_special_tokens = True
    found = pack_documents(docs, path).toPandas()
    for doc_id, text, *_ in rows[:23]:
        if doc_id in (3, 4):  # these ids repeat
            continue
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = found[found.doc_id == doc_id].sort_values("start")
        assert pieces.start.tolist() == (pieces.length.cumsum() - pieces.length).tolist()
        assert pieces.length.sum() == len(ids) == pieces.doc_tokens.iloc[0]
        for p in pieces.itertuples():
            assert zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes()) == p.ids_crc32
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 1024


def test_plans_use_up_the_histogram():
    counts = np.random.default_rng(3).integers(0, 400, 96)
    counts[48:] = 0  # pieces over half a sequence may leave gaps that nothing fills
    plan = plan_sequences(counts, 96)
    assert sum(p * n for p, n in plan).tolist() == counts.tolist()
    assert max(int(p @ np.arange(1, 97)) for p, _ in plan) <= 96
    assert sum(n for _, n in plan) <= 1.02 * (counts @ np.arange(1, 97)) / 96 + 1


def test_empty_tables(spark, empty):
    folder = tempfile.mkdtemp(prefix="empty-")
    assert near_duplicate_groups(empty).count() == 0
    assert DigestIndex(spark, folder + "/index", 2).deduplicate(empty, folder).count() == 0
    assert scan_licenses(empty).count() == 0
    assert encode_texts(empty, _vocabulary("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert pack_documents(empty, _vocabulary("byte_bpe_50k.json")).count() == 0
