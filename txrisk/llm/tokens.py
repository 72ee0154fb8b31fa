"""Token ids of whole texts, equal to those of the tokenizers library but several times faster.

Both encoders merge with tiktoken, which only knows plain byte vocabularies. The few texts
that it can't take, or might split otherwise, go to the tokenizers library itself.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_END = "</w>"


def byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load(tokenizer_json: str):
    """The library's own tokenizer, without truncation and padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ByteLevelEncoder:
    """Ids by a byte-level BPE tokenizer file whose ids follow its merges."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        spec, symbols = json.loads(tokenizer_json), byte_of_symbol()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        #: The bytes of each token.
        self.token_bytes = {i: bytes(symbols[c] for c in word) for word, i in spec["model"]["vocab"].items() if word not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks={b: i for i, b in self.token_bytes.items()}, special_tokens=special)
        self.tokenizer_json, self.library = tokenizer_json, None

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """Token ids of a text. Special strings in it become their own tokens, or are plain text if `special` is false."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:  # a run of white space that is too long for tiktoken's pattern
            self.library = self.library or load(self.tokenizer_json)
            self.library.encode_special_tokens = not special
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


class WordEncoder:
    """Ids by a BPE tokenizer file that lower-cases texts, drops white space and marks the ends of words.

    A word never holds a space, so the space after it can stand for the end mark.
    """

    def __init__(self, tokenizer_json: str):
        import regex
        import tiktoken

        spec, symbols = json.loads(tokenizer_json), byte_of_symbol()
        self.library, self.special = load(tokenizer_json), [t["content"] for t in spec["added_tokens"]]
        words = {w: i for w, i in spec["model"]["vocab"].items() if w not in self.special}
        ranks = {bytes(symbols[c] for c in w.removesuffix(WORD_END)) + b" " * w.endswith(WORD_END): i for w, i in words.items()}
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.fast = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def is_plain(self, text: str) -> bool:
        """Whether Python lower-cases and splits the text as the library does.

        It doesn't for the capital sigma, which depends on its place in a word, and for
        letters that its Unicode tables lack.
        """
        if any(s in text for s in self.special):
            return False
        return text.isascii() or not any(c == "Σ" or unicodedata.category(c) == "Cn" for c in set(text) if c >= "Ͱ")

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special strings in it become their own tokens."""
        if not self.is_plain(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        words = self.words.findall(unicodedata.normalize("NFC", text).lower())
        return self.fast.encode_to_numpy(" ".join(words) + " ", disallowed_special=())
