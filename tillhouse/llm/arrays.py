"""Vectorised helpers for processing batches of texts as flat NumPy arrays of words or code points."""

from __future__ import annotations

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SPACE = ord(" ")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: token ``i`` is ``distinct[codes[i]]`` and belongs to text ``owner[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owner: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, preserving word order."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.flatten(), "")
    words = parts.flatten().filter(is_word).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        pc.list_parent_indices(parts).filter(is_word).to_numpy(),
    )


def to_code_points(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with ``before`` and ``after``, and return the concatenated code points and start offsets."""
    padded = [before + text + after for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, offsets([len(text) for text in padded])[:-1]


def decode_code_points(code_points: np.ndarray) -> str:
    return code_points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


@cache
def character_class(pattern: str) -> np.ndarray:
    """Return a boolean mask, indexed by code point, for a regex character class such as ``[\\p{L}]``."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(
        f"{pattern}+", decode_code_points(np.arange(len(mask)))
    ):
        mask[match.start() : match.end()] = True
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_rows(values: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the integers along the last axis."""
    hashes = np.zeros(values.shape[:-1], np.uint64)
    for column in range(values.shape[-1]):
        hashes += values[..., column]
        hashes *= GOLDEN_GAMMA
    return hashes


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode keys in order of appearance. Return each key's code and one input index per code."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    indices = np.empty(len(encoded.dictionary), np.intp)
    indices[codes] = np.arange(len(codes))
    return codes, indices


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - offsets(lengths)[run_idx]


def to_list_array(
    values: pa.Array | np.ndarray, parent_idx: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into ``n_lists`` lists. Values must already be sorted by ``parent_idx``."""
    return pa.ListArray.from_arrays(
        offsets(np.bincount(parent_idx, minlength=n_lists)), values
    )


def records(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
