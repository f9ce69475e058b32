"""Token ids for vocabularies of lower-cased words whose last token marks the word's end.

The ids are those of the ``tokenizers`` library.  Texts of common characters
are encoded by another library, which is several times as fast: there a blank
stands for the mark of a word's end, since words hold none.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from textrate.llm.bpe import byte_characters

WORD_END = "</w>"
#: Latin letters and common punctuation: here both libraries agree, and normal forms change nothing.
COMMON = [*map(chr, range(0x180)), *map(chr, range(0x2010, 0x2028)), "€"]


def _words() -> re.Pattern:
    """What the vocabulary takes for a word, over ``COMMON``: contractions, letters, single digits, runs of signs."""
    blank = {c for c in COMMON if c.isspace() and c not in "\x1c\x1d\x1e\x1f"}
    kind = lambda first: "".join(re.escape(c) for c in COMMON if unicodedata.category(c)[0] == first)
    letters, numbers, blanks = kind("L"), kind("N"), "".join(map(re.escape, blank))
    return re.compile(f"'(?:[stmd]|re|ve|ll)|[{letters}]+|[{numbers}]|[^{letters}{numbers}{blanks}]+")


@lru_cache(maxsize=2)
def word_encoder(document: str) -> Callable[[str], np.ndarray]:
    """Encoder for the ``tokenizers`` JSON document; names of special tokens in a text become those tokens."""
    slow, spec, byte = Tokenizer.from_str(document), json.loads(document), byte_characters()
    specials = [t["content"] for t in spec["added_tokens"]]
    ranks = {}
    for token, i in spec["model"]["vocab"].items():
        if token not in specials:
            word = token.removesuffix(WORD_END) or token
            ranks[bytes(byte[c] for c in word) + b" " * (word != token)] = i
    fast = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
    words = _words()
    other = re.compile("|".join([f"[^{''.join(map(re.escape, COMMON))}]", *map(re.escape, specials)]))

    def encode(text: str) -> np.ndarray:
        if other.search(text):
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)
        found = words.findall(text.lower())
        return np.array(fast.encode_ordinary(" ".join([*found, ""])), np.uint32)

    return encode
