"""Token ids of whole texts from a public byte-level vocabulary."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np

RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"

# The split pattern published with the vocabulary.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


@lru_cache(maxsize=2)
def _encoder(folder: str):
    import tiktoken

    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as vocabulary:
        special = {t["content"]: t["id"] for t in json.load(vocabulary)["added_tokens"]}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _fallback(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, VOCABULARY))


def token_ids(text: str, folder: str) -> np.ndarray:
    """Ids of a text; a string that names a special token becomes that token.

    Both libraries give the same ids.  The faster one limits how far its
    split pattern may search, so the other takes texts that exceed it.
    """
    try:
        return np.array(_encoder(folder).encode(text, allowed_special="all"), "<u4")
    except BaseException as error:
        if isinstance(error, (KeyboardInterrupt, SystemExit, MemoryError, OSError)):
            raise
        return np.array(_fallback(folder).encode(text, add_special_tokens=False).ids, "<u4")
