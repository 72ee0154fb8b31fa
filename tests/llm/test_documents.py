"""Document operators against plain Python versions, on small made-up rows with odd cases among them."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import islice

import pytest

import corpus_pipeline
from txrisk.llm import licenses, mixing, ngram_join, packing, quality_model, quality_rules, token_counts
from txrisk.llm.components import stored
from txrisk.llm.jobs import tokenizer_path

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=rng.choice([1, 4, 5, 30, 120, 400])) for _ in range(30)]
    passage = rng.choices(words, k=60)
    texts: list[str | None] = [None, "", " \n\t ", "One", "one", "a b c d", "A B C D"]
    for text in base:
        texts.append(" ".join(text))
        for edits in (0, 1, 2, 5):
            near = list(text)
            for _ in range(edits):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append("  ".join(near).upper() if edits == 0 else "\n".join(near))
    texts += [" ".join(passage + rng.choices(words, k=k)) for k in (5, 10, 15, 60, 90) for _ in range(12)]
    family = rng.choices(words, k=80)
    for _ in range(120):  # many near copies, not all of them similar to each other
        near = list(family)
        for _ in range(rng.randrange(6)):
            near[rng.randrange(80)] = rng.choice(words)
        texts.append(" ".join(near))
    return [*texts, " ".join(rng.choices(words, k=30_000)), "x" * 200_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", f"s{min(i % 7, 3)}" if i % 11 else None, 0) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[9], (None, "no id here", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_groups_equal_all_pairs(docs, empty):
    rows = docs.collect()
    sets = []
    for row in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(row.text or "")]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= 75 * (len(a) + len(sets[j]) - shared):
                root[find(i)] = find(j)
    least = {}
    for i, row in enumerate(rows):
        if row.doc_id is not None:
            least[find(i)] = min(least.get(find(i), row.doc_id), row.doc_id)
    want = Counter((r.doc_id, len(s), least.get(find(i))) for i, (r, s) in enumerate(zip(rows, sets, strict=True)))
    assert Counter(tuple(r) for r in ngram_join.similar_documents(docs).collect()) == want
    assert ngram_join.similar_documents(empty).collect() == []


def test_rule_measures_equal_plain_counts(docs, empty):
    for row in quality_rules.apply_rules(docs).collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert quality_rules.apply_rules(empty).where("kept").count() == 0


def test_token_counts_equal_the_library(docs, empty, spark):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    odd = ["Hello <|endoftext|> World's 123 ÉTÉ é!!", "a\x1cb\x85c d", "😀 it's"]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(-1, t) for t in odd], "doc_id long, text string"))
    library = Tokenizer.from_file(path)
    want = Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False))) for r in rows.collect())
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(rows, path).collect()) == want
    assert token_counts.count_tokens(empty, path).count() == 0


def test_packing_keeps_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    rows = [r for r in packing.packed_documents(docs, path).collect()]
    library = Tokenizer.from_file(path)
    want = Counter((r.doc_id, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in [*library.encode(r.text or "", add_special_tokens=False).ids, 2]))) for r in docs.collect())
    whole, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length <= 4096 and zlib.crc32(r.ids) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        whole.setdefault(r.doc_id, {})[r.piece] = r
    for doc_id, pieces in whole.items():
        joined = b"".join(pieces[i].ids for i in range(len(pieces)))
        assert want[doc_id, zlib.crc32(joined)] and [p.start for _, p in sorted(pieces.items())] == [sum(pieces[j].length for j in range(i)) for i in range(len(pieces))]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= sum(r.length for r in rows) / 1024 * 1.05 + 1
    assert packing.packed_documents(empty, path).count() == 0


def test_near_copies_leave_one_document_of_each_group(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(rng.choices([f"w{i}" for i in range(500)], k=80)) for _ in range(4))
    rows = [(7, a), (3, a + " more"), (None, a), (None, b), (None, b + " more"), (None, b), (5, c), (5, d), (5, d), (9, d + " more")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    found = Counter((r.doc_id, r.text.removesuffix(" more")) for r in kept)
    assert found == Counter([(3, a), (None, b), (5, c), (5, d)])


def test_packed_sequences_follow_the_source_mix(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["one", "two", "three"], k=rng.choice([20, 90, 300, 700, 1500]))), "small" if i % 5 == 0 else "large") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = stored(corpus_pipeline.mix_sources(spark, docs, ""), "mix")
    place, source = {r.doc_id: r.place for r in mix.collect()}, {r[0]: r[2] for r in rows}
    found = corpus_pipeline.pack_sequences(spark, mix, "").collect()
    last = max(r.sequence_id for r in found)
    firsts = [place[r.doc_id] for r in sorted(found, key=lambda r: r.sequence_id) if r.offset == 0]
    assert len(firsts) == last + 1 and firsts == sorted(firsts)
    assert all(abs(r.sequence_id / last - place[r.doc_id] / max(place.values())) < 0.2 for r in found)
    early = [r for r in found if r.sequence_id < last * 0.4]  # both sources still have documents
    share = sum(r.length for r in early if source[r.doc_id] == "small") / sum(r.length for r in early)
    assert abs(share - 1 / 3) < 0.05  # square roots of 600 and 2400


@pytest.mark.parametrize("weights", [[5.0, 3.0, 1.5, 0.5], [19.0, *[2.0] * 19], [0.99, *[0.001] * 10], [1 / 3, *[i**0.5 / 700 for i in range(1, 150)]]])
def test_mix_stays_within_a_block_of_its_targets(weights):
    done, total = [0] * len(weights), sum(weights)
    for now, source in enumerate(islice(mixing.interleave([10**6] * len(weights), weights), 20_000), 1):
        done[source] += 1
        assert all(abs(n - now * w / total) < 1 for n, w in zip(done, weights, strict=True))


def test_mix_scales_weights_up_when_a_source_runs_out():
    done = [0, 0, 0]
    for now, source in enumerate(mixing.interleave([50, 3000, 2000], [1.0, 2.0, 1.0]), 1):
        done[source] += 1
        due = [now / 4, now / 2, now / 4] if now <= 200 else [50, 100 + (now - 200) * 2 / 3, 50 + (now - 200) / 3]
        if now <= 4550:  # then the second source runs out
            assert all(abs(n - x) < 1 + 1e-9 for n, x in zip(done, due, strict=True))
    assert done == [50, 3000, 2000]


def test_mix_gives_every_row_its_own_place(docs, empty):
    rows = mixing.mixed(docs, {"s0": 2.0, "s3": 1.0}, block_size=4).collect()
    assert len(rows) == docs.count() == len({(r.mix_slot, r.mix_place) for r in rows})
    assert {r.mix_slot for r in rows} == set(range(max(r.mix_slot for r in rows) + 1))
    assert mixing.mixed(empty).count() == 0
    named = mixing.mixed(docs.withColumns({"rank": docs.doc_id, "_source": docs.text, "mix_slot": docs.text}))
    assert named.where("not (rank <=> doc_id and _source <=> text)").count() == 0 and named.schema["mix_slot"].dataType.typeName() == "long"


def test_mix_keeps_all_of_many_sources_to_their_targets(spark):
    targets = {f"s{i}": 1.0 + i % 4 for i in range(90)}
    rows = [(i, f"s{i % 100}" if i % 100 < 99 else None) for i in range(10_000)]
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id long, source string"), targets, block_size=1).orderBy("mix_slot").collect()
    assert [r.mix_slot for r in found] == list(range(10_000))
    done, total = Counter(), sum(targets.values()) + 1  # the ten others share the smallest target
    for now, row in enumerate(found[:5000], 1):
        done[row.source] += 1
        assert now % 50 or all(abs(done[k] - now * w / total) < 1 for k, w in targets.items())
        assert now % 50 or all(abs(done[k] - now * 0.1 / total) < 1 for k in (None, "s95"))


def test_license_places_and_notices(spark, empty):
    texts = [
        "Released UNDER the (MIT) License, under the MIT license", "x " * 500 + "Apache License, Version 2.0", "CC-BY NC cc by nc", "This work is licensed under the GNU General Public License, version 3.",
        "cc by", None, "", "the license under MIT the", "under the mit\nlicense " * 40,
    ]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found] == [
        (9, 2, 1, 5, "mit", "mit"), (505, 1, 500, 500, "apache-2", "apache-2"), (6, 2, 0, 3, "cc-by-nc", "cc-by-nc"), (12, 0, None, None, "", "gpl"),
        (2, 0, None, None, "", ""), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (5, 0, None, None, "", ""), (160, 40, 0, 156, "mit", "mit"),
    ]
    assert licenses.scan_licenses(empty).count() == 0


def test_similar_licences_are_told_apart(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version 3."
    work = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {
        gnu.format("program", ""): "gpl", gnu.format("library", "Lesser "): "lgpl", gnu.format("program", "Affero "): "agpl", work.format(""): "cc-by", work.format("-ShareAlike"): "cc-by-sa",
        work.format("-NonCommercial"): "cc-by-nc", work.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa", "This work is about the creative commons and its international licence.": "",
    }
    padded = [(i, f"{'other words here ' * 40}{t}{' and more of them' * 40}") for i, t in enumerate(texts)]
    found = licenses.scan_licenses(spark.createDataFrame(padded, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == [*texts.values()]


def test_classifier_tells_held_out_documents_apart(spark, empty):
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choices("abcdefgh", k=5)) + ("" if i % 2 else "%%%") for _ in range(rng.randrange(5, 300)))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scored = quality_model.score_quality(docs.withColumn("held_out", quality_model.held_out(docs.doc_id)), quality_model.fit_quality(docs, labels)).collect()
    held = [r for r in scored if r.held_out]
    assert len(scored) == 601 and all(0 <= r.score <= 1 for r in scored)
    assert sum(r.predicted == r.doc_id % 2 for r in held) >= 0.95 * len(held) > 0
    assert quality_model.score_quality(empty, quality_model.fit_quality(empty, labels)).count() == 0
