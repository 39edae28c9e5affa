"""Token ids of whole texts for byte-level tokenizers that keep white space."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern that byte-level tokenizers of this family share.
_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _bytes_by_character() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return ({chr(byte): byte for byte in printable}
            | {chr(256 + i): byte for i, byte in enumerate(others)})


@lru_cache(maxsize=1)
def byte_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The tokenizer of a JSON file whose ids are also its merge ranks."""
    stored = json.loads(tokenizer_json)
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    byte_of = _bytes_by_character()
    ranks = {bytes(byte_of[c] for c in piece): i
             for piece, i in stored["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def encode(tokenizer_json: str, text: str) -> np.ndarray:
    """The ids of ``text``; a special token's name in the text becomes that token."""
    return byte_encoding(tokenizer_json).encode_to_numpy(text, allowed_special="all")
