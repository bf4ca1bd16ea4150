"""Simple-8b compression of token ids, with encoding and decoding vectorized across blocks.

The top four bits of each 64-bit word are a selector giving the count and bit width of the values
packed into the other 60 (Anh and Moffat, "Index compression using 64-bit words", 2010). A single
large id would widen every slot in its word, so these rare ids are written as ``ESCAPE``, and the
excess (``id - ESCAPE``) is appended after the block's ids.
"""

from __future__ import annotations

import numpy as np

from packhouse.llm.batches import bounds_of, concat_ranges

IDS_PER_BLOCK = 1024
ESCAPE = (1 << 15) - 1

# Values per word and bits per value, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 ids in blocks of ``IDS_PER_BLOCK``; return the words and their block bounds."""
    escaped = np.flatnonzero(ids >= ESCAPE)
    id_bounds = _block_bounds(len(ids))
    block_ends = id_bounds[escaped // IDS_PER_BLOCK + 1]
    values = np.insert(np.minimum(ids, ESCAPE), block_ends, ids[escaped] - ESCAPE)
    bounds = id_bounds + np.searchsorted(escaped, id_bounds)

    selectors = _choose_selectors(values, bounds)
    starts = _find_word_starts(selectors, bounds)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for selector, word_indices in _group_by_selector(selectors):
        offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(COUNTS[selector]):
            packed |= (
                values[offsets + slot].astype(np.uint64) << slot * WIDTHS[selector]
            )
        words[word_indices] = packed
    return words, np.searchsorted(starts, bounds)


def decode(words: np.ndarray, block_bounds: np.ndarray, n_ids: int) -> np.ndarray:
    """Decode ``n_ids`` ids from consecutive blocks. Only the last block may be partial."""
    selectors = (words >> 60).astype(np.uint8)
    starts = bounds_of(np.take(COUNTS, selectors))
    values = np.zeros(starts[-1], np.uint32)
    for selector, word_indices in _group_by_selector(selectors):
        offsets = starts[word_indices]
        packed = words[word_indices]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            values[offsets + slot] = packed >> slot * width & (1 << width) - 1

    bounds = starts[block_bounds]
    excess_starts = bounds[:-1] + np.diff(_block_bounds(n_ids))
    excess_indices = concat_ranges(excess_starts, bounds[1:] - excess_starts)
    ids = np.delete(values, excess_indices)
    ids[np.flatnonzero(ids == ESCAPE)] += values[excess_indices]
    return ids


def _block_bounds(n_ids: int) -> np.ndarray:
    return np.append(np.arange(0, n_ids, IDS_PER_BLOCK), n_ids)


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group word indices by selector, skipping zero-width selectors, which encode only zeros."""
    in_use = np.flatnonzero(np.bincount(selectors)).tolist()
    return [
        (selector, np.flatnonzero(selectors == selector))
        for selector in in_use
        if WIDTHS[selector]
    ]


def _choose_selectors(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each start position, choose the selector that packs the most values within the block."""
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    # Sentinels at each block start and at the end of the input stop words from crossing a boundary.
    lookahead = np.append(values, np.zeros(COUNTS[0], values.dtype))
    lookahead[bounds] = np.iinfo(values.dtype).max
    window_max, window_size = values.copy(), 1
    for selector in reversed(range(len(COUNTS) - 1)):
        for offset in range(window_size, COUNTS[selector]):
            np.maximum(
                window_max, lookahead[offset : offset + len(values)], out=window_max
            )
        window_size = COUNTS[selector]
        fits = window_max < 1 << WIDTHS[selector]
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, advancing through all blocks in lockstep."""
    counts = np.array(COUNTS)
    is_word_start = np.zeros(len(selectors), bool)
    positions, ends = bounds[:-1], bounds[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + counts[selectors[positions]]
        unfinished = positions < ends
        positions = positions[unfinished]
        ends = ends[unfinished]
    return np.flatnonzero(is_word_start)
