"""A tiktoken tokenizer whose vocabulary is serialised to the workers with the functions that use it."""

from __future__ import annotations

import base64
import hashlib
import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that this family of byte-level BPE vocabularies applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """A serialisable BPE tokenizer.

    ``version`` combines the file name and a content hash to keep counts from different vocabularies separate.
    """

    version: str
    ranks: bytes = field(repr=False, compare=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a local BPE rank file, defaulting to ``DEFAULT_VOCABULARY_FILE`` in ``TOKENIZER_DIR``."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a .tiktoken file, or set TOKENIZER_DIR")
        rank_file = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        )
        ranks = rank_file.read_bytes()
        return cls(
            f"{rank_file.stem}@{hashlib.sha256(pattern.encode() + ranks).hexdigest()[:12]}",
            ranks,
            pattern,
        )

    def count(self, text: str) -> int:
        return len(_load_encoding(self).encode_ordinary(text))

    def count_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.count, texts.to_pylist()), pa.int64())


@lru_cache(maxsize=2)
def _load_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    lines = map(bytes.split, tokenizer.ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    return tiktoken.Encoding(
        tokenizer.version,
        pat_str=tokenizer.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
