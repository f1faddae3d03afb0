"""Shingle sets as they are stored for comparison."""

import numpy as np

from tracerlake.llm import similar_documents


def test_packed_shingles_share_what_the_sets_share():
    hashes = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2))
    left, right = hashes[:2000], hashes[1500:]
    assert similar_documents.shared_shingles(*map(similar_documents.packed, (left, right))) == 500
    assert similar_documents.shared_shingles(b"", similar_documents.packed(left)) == 0


def test_bitmaps_of_unequal_length_bound_what_differs():
    hashes = np.random.default_rng(2).integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2)
    left, right = similar_documents.parities(hashes[:2100], 8192), similar_documents.parities(hashes[:2000], 4096)
    assert 80 < similar_documents.differing(left, right) <= 100
    assert 80 < similar_documents.differing(right, left) <= 100
    assert similar_documents.differing(left, similar_documents.parities(hashes[2100:], 4096)) > 1000
