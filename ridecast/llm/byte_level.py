"""Token ids of whole texts in a byte-level vocabulary, for operators that need them in passing."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from ridecast.llm.byte_pair import SPLIT

#: Texts of more characters go to the encoder of the ``tokenizers`` library.
LONG_TEXT = 200_000


def byte_of_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable bytes stand for themselves,
    the others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """Ids of a byte-level vocabulary in which earlier merges have lower ids."""

    def __init__(self, tokenizer_json: str):
        self.json = tokenizer_json
        known, model = byte_of_characters(), json.loads(tokenizer_json)
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(map(known.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = {i: t for t, i in ranks.items()}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Slower, but takes white space of any length."""
        tokenizer = Tokenizer.from_str(self.json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids(self, text: str) -> np.ndarray:
        if len(text) > LONG_TEXT:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4")


@lru_cache(maxsize=1)
def byte_level(tokenizer_json: str) -> ByteLevel:
    """One encoder for all tasks of a Python process."""
    return ByteLevel(tokenizer_json)
