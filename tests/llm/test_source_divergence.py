"""Vocabulary comparison against a plain version, over small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from labelaudit.llm import source_divergence as module
from labelaudit.llm.source_divergence import source_divergence, term_shares

SCHEMA = "doc_id long, text string, lang string, source string, term string, number int"


def _plain(rows, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        docs[lang].update(set(words))
        counts[lang, source].update(words)
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [w for w, n in docs[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (count[w] + 1) // total for w in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((own[s][w] - own[o][w]) ** 2 // own[o][w] for w in kept), o) for o in sources if o != s]
            terms = [
                (-((own[s][w] - whole[w]) ** 2 // whole[w]), w)
                for w in kept
                if counts[lang, s][w] and own[s][w] > whole[w]
            ]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["the", "The", "é", "naïve", "日本", "a1b", "x-y", "don't", *(f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9))]
    rows = []
    for i in range(150):
        size = rng.choice([0, 1, 5, 40])
        text = " ".join(words[min(int(rng.expovariate(0.05 + 0.02 * (i % 4))), len(words) - 1)] for _ in range(size))
        rows.append((text, rng.choice(["en", "fr", None, ""]), f"s{i % 5}"))
    rows += [(None, "en", "silent"), ("only here", "xx", "a"), (None, "xx", None), ("", "yy", "alone"), rows[3], rows[3]]
    return rows + [("the " * 50_000, "fr", "s1"), ("wordjoined", "en", "s1"), ("wordjoined", "en", "s1")]


@pytest.mark.parametrize("top, shard_terms, terms_at_once, cells", [(200, 1 << 17, 1 << 21, 1 << 18), (3, 20, 50, 40)])
def test_ranks_equal_a_plain_version(spark, rows, monkeypatch, top, shard_terms, terms_at_once, cells):
    monkeypatch.setattr(module, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(module, "TERMS_AT_ONCE", terms_at_once)
    monkeypatch.setattr(module, "BLOCK_CELLS", cells)
    docs = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], SCHEMA)
    assert sorted(map(tuple, source_divergence(docs, top=top).collect())) == _plain(rows, top)


def test_an_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_of_very_large_counts_are_exact():
    rng = random.Random(1)
    for _ in range(1000):
        total = rng.randrange(1, 290_000_000_000_000)
        count = rng.randrange(1, total + 1)
        assert term_shares(np.array([count]), np.array([total])).tolist() == [1 + 10**9 * count // total]
