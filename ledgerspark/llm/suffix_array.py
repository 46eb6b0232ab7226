"""Suffix arrays over token ids, used to find n-grams shared by multiple pages."""

import numpy as np


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    A suffix's rank is the first position of its group of equal prefixes. Each pass sorts only the groups that are
    still tied, by the rank of the suffix that starts one prefix length later.
    """
    n_tokens = len(tokens)
    suffixes = np.arange(n_tokens)
    positions = np.arange(n_tokens)
    rank = np.full(n_tokens + 1, -1)
    keys, prefix_length = tokens.astype(np.int64), 1
    while len(positions):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        starts = suffixes[positions][sort_order]
        suffixes[positions] = starts
        is_first = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[starts] = np.maximum.accumulate(np.where(is_first[:-1], positions, 0))
        is_tied = ~(is_first[:-1] & is_first[1:])
        positions = positions[is_tied]
        starts = starts[is_tied]
        keys = (
            rank[starts] * (n_tokens + 1)
            + rank[np.minimum(starts + prefix_length, n_tokens)]
            + 1
        )
        prefix_length *= 2
    return suffixes


def count_pages_per_ngram(
    tokens: np.ndarray, page_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """For each position, count the distinct pages that contain the n-gram starting there.

    Suffixes that begin with the same n-gram are adjacent in the suffix array. Tokens must be non-negative.
    """
    suffixes = suffix_array(tokens)
    padded = np.concatenate([tokens, -1 - np.arange(ngram_size)])
    matches = np.arange(1, len(suffixes))
    for offset in range(ngram_size):
        matches = matches[
            padded[suffixes[matches] + offset] == padded[suffixes[matches - 1] + offset]
        ]

    repeated = np.union1d(matches, matches - 1)
    ngram_ids = np.cumsum(~np.isin(repeated, matches))
    n_pages = page_ids.max(initial=0) + 1
    pages_per_ngram = np.bincount(
        np.unique(ngram_ids * n_pages + page_ids[suffixes[repeated]]) // n_pages
    )
    page_counts = np.ones(len(tokens), np.int64)
    page_counts[suffixes[repeated]] = pages_per_ngram[ngram_ids]
    return page_counts
