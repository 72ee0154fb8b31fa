"""Token packing, token alignment and word search against plain Python versions, on small made-up rows with odd cases among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from txrisk.llm import alignment, balanced_packing, lexical_search, tokens
from txrisk.llm.jobs import tokenizer_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_texts() -> list[str | None]:
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioutnsr", k=rng.randrange(1, 9))) for _ in range(300)]
    plain = [" ".join(rng.choices(words, k=rng.choice([1, 3, 40, 300]))) for _ in range(120)]
    odd = [
        "It's ΟΔΟΣ, été 𝔘ni\x1ccode\n\n\t  x", "<|endoftext|> and <|startoftext|>", "▁ is lost", "naïve 日本語 テスト 123 😀", " ", "\n", "-_-", "ꟛ new letter",
        "  two  spaces ", "a" * 5000, " ".join(rng.choices(words, k=9000)), " " * 1_100_000 + "end",
    ]
    return [None, "", *plain, *odd, plain[0], plain[0].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    """With an extra column named like one of the results."""
    return spark.createDataFrame([*((i * 2, t, 1) for i, t in enumerate(made_up_texts())), (2, "", 1), (None, "no id", None)], "doc_id long, text string, length int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.mark.parametrize(("kind", "name"), [(tokens.WordEncoder, "word_bpe_49k.json"), (tokens.ByteLevelEncoder, "byte_bpe_50k.json")])
def test_token_ids_equal_the_library(kind, name):
    with open(tokenizer_path(name), encoding="utf-8") as file:
        spec = file.read()
    ours, library = kind(spec), tokens.load(spec)
    for text in made_up_texts():
        assert ours.encode(text or "").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_differencing_gives_nearly_equal_windows():
    rng = random.Random(1)
    import numpy as np

    lengths = np.array([min(2047, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(1200)])
    sums = np.bincount(balanced_packing.split_evenly(lengths, 372), lengths, 372)
    assert sums.sum() == lengths.sum() and sums.max() - sums.min() < 0.05 * sums.mean()


@pytest.mark.parametrize("lengths", [[700] * 900, [1500] * 500, [1] * 3000, [2048] * 3, [5000, 1, 2047, 2049], [*range(1, 1500, 2)], []])
def test_only_the_last_sequence_has_padding(lengths):
    import numpy as np

    rows = [*balanced_packing.packed_rows(((i, np.arange(n, dtype="<u4")) for i, n in enumerate(lengths)), 2048)]
    filled = Counter()
    for row in rows:
        assert row[6] == filled[row[5]]
        filled[row[5]] += row[2]
    assert len(filled) == -(-sum(lengths) // 2048) and max(filled.values(), default=0) <= 2048


def test_even_packing_keeps_every_token_once(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        library = tokens.load(file.read())
    want = Counter()
    for r in docs.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        want[r.doc_id] += len(ids)
    pieces, filled = {}, {}
    for r in balanced_packing.pack_evenly(docs, path).collect():
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.length, r.ids))
    assert sum(want.values()) == sum(n for x in pieces.values() for _, n, _ in x)
    for (doc_id, n), found in pieces.items():
        assert want[doc_id] >= n and sum(length for _, length, _ in found) % n == 0
        text = [r.text for r in docs.where(docs.doc_id.eqNullSafe(doc_id)).collect()] if doc_id in (4, 250) else []
        if len(text) == 1:
            ids = b"".join(x[2] for x in sorted(found))
            assert ids == b"".join(i.to_bytes(4, "little") for i in [*library.encode(text[0] or "", add_special_tokens=False).ids, 1])
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert balanced_packing.pack_evenly(empty, path).collect() == []


def plain_alignment(rows, a_file: str, b_file: str) -> Counter:
    """Every pair of tokens compared, group by group."""
    with open(a_file, encoding="utf-8") as file:
        a_tokens = tokens.load(file.read())
    a_tokens.encode_special_tokens = True
    symbols = tokens.byte_of_symbol()
    a_bytes = {t: bytes(symbols[c] for c in w) for w, t in a_tokens.get_vocab().items() if w != "<|endoftext|>"}
    with open(b_file, "rb") as file:
        b_tokens = alignment.PieceEncoder(file.read())
    links, groups = [], []
    for row in rows:
        a = a_tokens.encode(" " + (row.text or ""), add_special_tokens=False).ids
        b = b_tokens.encode([row.text or ""])[0]
        joined = [b"".join(map(table.__getitem__, ids)) for table, ids in ((a_bytes, a), (b_tokens.token_bytes, b))]
        if not row.text or set(joined) != {(" " + row.text).encode()}:
            a, b = [], []
        spans = []
        for table, ids in ((a_bytes, a), (b_tokens.token_bytes, b)):
            end = 0
            spans.append([(end, end := end + len(table[i]), i) for i in ids])
        shared = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        found, at = [], [0, 0]
        for cut in shared:
            texts = []
            for side in (0, 1):
                first = at[side]
                while at[side] < len(spans[side]) and spans[side][at[side]][1] <= cut:
                    at[side] += 1
                texts.append(",".join(str(i) for _, _, i in spans[side][first : at[side]]))
            found.append("|".join(texts))
        groups.append((len(a), len(b), len(found), hashlib.sha256(";".join(found).encode()).hexdigest() if found else ""))
        overlaps, first = [], 0
        for s, e, i in spans[0]:
            while first < len(spans[1]) and spans[1][first][1] <= s:
                first += 1
            k = first
            while k < len(spans[1]) and spans[1][k][0] < e:
                overlaps.append((i, spans[1][k][2]))
                k += 1
        links.append(overlaps)
    count = Counter(pair for x in links for pair in x)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    return Counter(
        (row.doc_id, *g[:3], len(x), g[3], sum(count[p] == most[p[1]] for p in x), sum(count[p] for p in x)) for row, x, g in zip(rows, links, groups, strict=True)
    )


@pytest.mark.parametrize("block", [1 << 21, 500])
def test_alignment_equals_a_plain_version(docs, empty, block):
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    found = alignment.align_tokens(docs, *files, block)
    assert Counter(map(tuple, found.collect())) == plain_alignment(docs.collect(), *files)
    assert alignment.align_tokens(empty, *files).collect() == []


def plain_search(docs, items, k: int) -> list[tuple]:
    """Every document scored for every item."""

    def terms(text):
        return [w.translate({c: c + 32 for c in range(65, 91)}) for w in TERM.findall(text or "")]

    counted = [(r.doc_id, Counter(terms(r.text))) for r in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    queries, rows = {}, []
    for item in items:
        queries.setdefault(item.item_id, set()).update(terms(item.text))
    for item_id, wanted in queries.items():
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("sizes", [{}, {"width": 4, "query_chars": 9000}])
def test_search_equals_scoring_everything(spark, docs, empty, sizes):
    texts = made_up_texts()
    items = [(i, " ".join((texts[i + 5] or "").split()[:30])) for i in range(40)] + [(3, "more Words"), (90, None), (91, "zzz"), (92, "éte 日本語 🙂"), (None, texts[9]), (93, texts[9]), (93, texts[9])]
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in lexical_search.search(docs, queries, **sizes).collect()]
    assert sorted(found, key=repr) == sorted(plain_search(docs.collect(), queries.collect(), 10), key=repr)
    assert lexical_search.search(empty, queries).collect() == [] == lexical_search.search(docs, queries.limit(0)).collect()
