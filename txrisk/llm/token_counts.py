"""Token counts of whole texts for BPE tokenizers that drop white space.

Most words of a text are single tokens. Which vocabulary strings encode alone as one
token is proved once with the tokenizer library. A matching word counts 1 without being
merged, and only the other words go through the library, each once for a batch of many.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.tokens import WORD_END, byte_of_symbol, load
from txrisk.session import ship_package

#: Words whose counts a worker keeps; it starts anew beyond.
MOST_KEPT = 1_000_000
#: What Python takes for white space but Unicode doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """The words, as the tokenizer writes them before merging, that become exactly one token.

    Each vocabulary string with an end mark is turned back into text, split and encoded.
    It counts only if it stays one word and gives its own id.
    """
    tokenizer, symbols = load(tokenizer_json), byte_of_symbol()
    texts = {}
    for token, i in json.loads(tokenizer_json)["model"]["vocab"].items():
        word = token.removesuffix(WORD_END)
        if token != word and all(c in symbols for c in word):
            try:
                texts[word] = (bytes(symbols[c] for c in word).decode(), i)
            except UnicodeDecodeError:  # part of a character
                continue
    encoded = tokenizer.encode_batch_fast([t for t, _ in texts.values()], add_special_tokens=False)
    return frozenset(w for (w, (t, i)), e in zip(texts.items(), encoded, strict=True) if e.ids == [i] and [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(t)] == [w])


class TokenCounter:
    """Counts tokens of texts; keeps the counts of words it has seen."""

    def __init__(self, tokenizer_json: str, whole: frozenset[str]):
        self.tokenizer, self.whole = load(tokenizer_json), whole
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kept: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Count the tokens of new words: 1 for each part that is a whole token, and what merging gives for the others."""
        new = [w for w in words if w not in self.kept]
        if not new:
            return
        normal = self.tokenizer.normalizer.normalize_str(" ".join(new))
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        at = np.array([span[0] for _, span in parts], np.int64)
        counts = np.ones(len(parts), np.int64)
        rest = [i for i, (part, _) in enumerate(parts) if part not in self.whole]
        merged = self.tokenizer.encode_batch_fast([normal[parts[i][1][0] : parts[i][1][1]] for i in rest], add_special_tokens=False)
        counts[rest] = [len(e) for e in merged]
        ends = np.cumsum([len(w) + 1 for w in normal.split(" ")])
        totals = np.bincount(np.searchsorted(ends, at, "right"), counts, minlength=len(new)).astype(np.int64)
        self.kept.update(zip(new, totals.tolist(), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        if len(self.kept) > MOST_KEPT:
            self.kept.clear()
        odd = [any(s in t for s in self.special) or any(s in t for s in _SEPARATORS) for t in texts]
        split = [[] if o else t.split() for t, o in zip(texts, odd, strict=True)]
        self.learn(set().union(*split))
        return [len(self.tokenizer.encode(t, add_special_tokens=False)) if o else sum(map(self.kept.__getitem__, words)) for t, o, words in zip(texts, odd, split, strict=True)]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    Tokens are those of the library without added ones; special strings inside a text
    count as it takes them. A null text counts as empty. Repeated rows are kept and other
    columns ignored.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((spec, whole_tokens(spec)))

    def count(batches):
        counter = TokenCounter(*shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = part.column(1).fill_null("")
                n = pa.array(counter.count(texts.to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), pc.binary_length(texts).cast(pa.int64()), n, pc.greater(n, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
