"""Fuzzy join keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word and its 23 one-bit
neighbours gives one or six codewords, the word's *indices*. Two words at most 2 bits apart share a neighbour, and so an
index. See Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme for a Fault-Tolerant Indexing" (2000).

Each fingerprint is split into three segments. If two fingerprints differ in at most 2 bits, one segment is identical
and the next shares an index. If they differ in at most 5 bits, two segments each share an index.
"""

from itertools import combinations

import numpy as np

_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def bit_flip_masks(n_bits: int, max_flips: int) -> list[int]:
    """Return all masks of width ``n_bits`` with at most ``max_flips`` bits set."""
    return [
        sum(1 << bit for bit in set_bits)
        for count in range(max_flips + 1)
        for set_bits in combinations(range(n_bits), count)
    ]


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six indices per 23-bit word. If a word has only one index, it is repeated six times."""
    return (words[:, None] ^ _ERRORS_BY_SYNDROME[_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a row of keys (not deduplicated) per fingerprint. Any two within ``max_distance`` (<= 5) bits share one."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    indices = [codeword_indices(segment) for segment in segments]
    keys = []
    for i, segment in enumerate(segments):
        prefixes = segment[:, None] if max_distance <= 2 else indices[i]
        suffixes = indices[(i + 1) % len(segments)]
        segment_keys = (
            i << _WORD_BITS | prefixes[:, :, None]
        ) << _INDEX_BITS | suffixes[:, None, :]
        keys.append(segment_keys.reshape(len(fingerprints), -1))
    return np.hstack(keys)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word divided by the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to the error patterns between a word and the codewords it and its neighbours decode to."""
    errors = np.array(bit_flip_masks(_WORD_BITS, 3))
    neighbour_masks = np.array(bit_flip_masks(_WORD_BITS, 1))
    errors = errors[np.argsort(_syndromes(errors))]
    differences = (
        neighbour_masks ^ errors[_syndromes(errors[:, None] ^ neighbour_masks)]
    )
    return np.array([np.resize(np.unique(row), 6) for row in differences])


_ERRORS_BY_SYNDROME = _build_error_table()
