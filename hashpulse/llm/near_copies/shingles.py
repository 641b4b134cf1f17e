"""Convert documents to sets of word shingles, each represented by a 64-bit hash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hashpulse.llm.texts import (
    Lists,
    hash_ngrams,
    hash_words,
    sizes_to_offsets,
    concat_ranges,
)


def build_shingle_sets(texts: pa.Array, width: int) -> Lists:
    """Return each text's sorted distinct shingles after ASCII lowercasing and whitespace splitting.

    A text with fewer than ``width`` words produces one shingle, and a text without words has none.
    """
    words = hash_words(pc.ascii_lower(texts))
    sizes = words.sizes()
    offsets = sizes_to_offsets(np.maximum(sizes, width) * (sizes > 0))
    padded = np.zeros(offsets[-1], np.int64)
    padded[concat_ranges(offsets[:-1], sizes)] = words.values
    return hash_ngrams(Lists(padded, offsets), width).distinct()


def compute_set_digests(sets: Lists) -> pa.Array:
    """Return a 16-byte digest for each set. Identical sets have the same digest."""
    return pa.array(
        [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))], pa.binary()
    )
