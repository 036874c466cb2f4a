"""Token ids of whole texts under a tokenizer file.

Byte-level BPE vocabularies split a text before each space that a non-space
follows, so such parts are encoded once per worker and then looked up. The ids
are those of the ``tokenizers`` library, which also encodes every text that the
shortcut does not cover and every other kind of vocabulary.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np

CACHED_PARTS = 300_000  # parts kept by a worker, about 60 MB

# The split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space, and separators on which the two libraries differ.
UNUSUAL = re.compile(r"\s\s|[\x1c-\x1f\x85]")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Parts(dict):
    """Ids of the parts met so far; a part is kept without the space before it."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED_PARTS:
            self.clear()
        ids = self[part] = array("I", self.encode(f" {part}")).tobytes()
        return ids


class Encoder:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unusual = re.compile("|".join([UNUSUAL.pattern, *added]))
        self.fast = self._ranked(path)
        self.parts = Parts(self.fast.encode_ordinary) if self.fast else None

    def _ranked(self, path: str):
        """An encoder by ranks, if the file is a plain byte-level BPE whose ids
        follow the order of its merges."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if (model.get("type") != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
                or not before.get("use_regex", True) or spec.get("normalizer") or model.get("ignore_merges")):
            return None
        vocab = model["vocab"]
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            return None
        import tiktoken

        self.after_space = np.zeros(max(vocab.values()) + 1, bool)
        special = {t["content"] for t in spec.get("added_tokens", []) if t.get("special")}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}
        self.after_space[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if self.fast is None or self.unusual.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        return array("I", self.fast.encode_ordinary(first)).tobytes() + b"".join(map(self.parts.__getitem__, rest))

    def first_ids(self, words: list[str]) -> np.ndarray:
        """The first id of each word when a space stands before it."""
        text = " ".join(["", *words])
        if self.fast is not None and not UNUSUAL.search(text):
            ids = np.array(self.fast.encode_ordinary(text), np.int64)
            return ids[self.after_space[ids]]
        if len(words) < 2:
            return np.array([self.tokenizer.encode(f" {w}", add_special_tokens=False).ids[0] for w in words], np.int64)
        half = len(words) // 2
        return np.concatenate([self.first_ids(words[:half]), self.first_ids(words[half:])])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder, loaded once."""
    return Encoder(path)
