"""Sorted word shingle sets and partition-based signatures for set similarity joins.

Shingles are identified and globally ordered by a 64-bit hash. At level L, the hash space is split
into 2^L equal-width ranges, called fragments. A segment is the part of a set within one fragment.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from macrofund.llm.batches import (
    dictionary_encode_parts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    mix64,
)

LEVEL_BITS = 5
# Each level has one spare (redundant) segment, plus one per this many fragments.
FRAGMENTS_PER_SPARE = 8

_FRAGMENTS = 1 << np.arange(1 << LEVEL_BITS)
_SPARES = _FRAGMENTS // FRAGMENTS_PER_SPARE + 1


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A non-blank text
    with fewer than `shingle_size` words produces a single shingle.
    """
    words, offsets, vocab = dictionary_encode_parts(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    vocab = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[words]
    lengths = np.diff(offsets)
    words_left = np.repeat(offsets[1:], lengths) - np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    for shift in range(shingle_size):
        hashes = mix64(hashes + np.roll(word_hashes, -shift) * (words_left > shift))
    is_complete = words_left >= np.repeat(np.minimum(lengths, shingle_size), lengths)
    hashes = hashes[is_complete]
    offsets = lengths_to_offsets(is_complete)[offsets]

    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_new = hashes != np.roll(hashes, 1)
    is_new[offsets[:-1][lengths > 0]] = True
    return hashes[is_new], lengths_to_offsets(is_new)[offsets]


def compute_segment_offsets(
    hashes: np.ndarray, offsets: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Return the offsets of all segments, partitioning each set at its given level."""
    set_ids = offsets_to_segment_ids(offsets)
    fragment_offsets = lengths_to_offsets(_FRAGMENTS[levels])
    fragments = (hashes >> (64 - levels[set_ids]).astype(np.uint64)).astype(np.int64)
    return lengths_to_offsets(
        np.bincount(
            fragment_offsets[set_ids] + fragments, minlength=fragment_offsets[-1]
        )
    )


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's signatures as a flat array with offsets.

    A signature is the hash of a selected segment, with its level in the low bits. Two sets with
    similarity of at least `threshold` differ in few shingles, and therefore in few segments. At
    the smaller set's level, they share more signatures than that level has spare segments.
    """
    set_ids, levels, signature_counts = _plan_segmentations(np.diff(offsets), threshold)
    plan_offsets = lengths_to_offsets(np.diff(offsets)[set_ids])
    shifts = (offsets[set_ids] - plan_offsets[:-1])[
        offsets_to_segment_ids(plan_offsets)
    ]
    hashes = hashes[np.arange(plan_offsets[-1]) + shifts]
    bounds = compute_segment_offsets(hashes, plan_offsets, levels)

    # Both sets in a pair select their longest segments, which unrelated sets share least often.
    fragment_offsets = lengths_to_offsets(_FRAGMENTS[levels])
    plan_ids = offsets_to_segment_ids(fragment_offsets)
    fragments = np.arange(len(plan_ids)) - fragment_offsets[plan_ids]
    selected = np.lexsort((-np.diff(bounds), plan_ids))[
        fragments < signature_counts[plan_ids]
    ]
    digests = mix64(
        segment_sums(hashes, bounds)[selected] + fragments[selected].astype(np.uint64)
    )
    signatures = digests.view(np.int64) << LEVEL_BITS | levels[plan_ids[selected]]
    return (
        signatures,
        lengths_to_offsets(signature_counts)[
            np.searchsorted(set_ids, np.arange(len(offsets)))
        ],
    )


def most_unshared(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum number of unshared signatures that still allows a match, per set size."""
    set_ids, levels, signature_counts = _plan_segmentations(sizes, threshold)
    min_spares = np.full(len(sizes), _SPARES[-1])
    np.minimum.at(min_spares, set_ids, _SPARES[levels])
    return (
        np.bincount(set_ids, signature_counts, len(sizes)).astype(np.int64)
        - min_spares
        - 1
    )


def _plan_segmentations(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, level and signature count of each segmentation.

    Each set is partitioned at its own level and at the levels of smaller sets it could match.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def max_differences(size: np.ndarray) -> np.ndarray:
        return size * (denominator - numerator) // numerator

    def get_level(size: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            _FRAGMENTS - _SPARES, max_differences(size), side="right"
        )

    min_levels = get_level(-(-sizes * numerator // denominator))
    offsets = lengths_to_offsets((get_level(sizes) - min_levels + 1) * (sizes > 0))
    set_ids = offsets_to_segment_ids(offsets)
    levels = min_levels[set_ids] + np.arange(len(set_ids)) - offsets[set_ids]
    signature_counts = np.minimum(
        max_differences(sizes)[set_ids] + _SPARES[levels] + 1, _FRAGMENTS[levels]
    )
    return set_ids, levels, signature_counts
