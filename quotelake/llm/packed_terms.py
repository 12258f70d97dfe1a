"""Count terms with numpy: short ones packed into 64-bit words and radix-sorted, long ones sorted as bytes.

A term of up to 8 bytes is one word, one of up to 16 bytes two; unused bytes are 0, which no
term holds, so words compare as the terms do. Longer terms are sorted as byte strings, in one
bucket per power of two, so that a long term does not make room for all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from quotelake.executors import ship_by_value
from quotelake.llm.byte_arrays import runs

ship_by_value(__name__)

# What each byte of UTF-8 text stands for: ASCII letters in lower case and all bytes of other
# characters belong to terms, everything else separates them.
TERM_BYTE = np.arange(256, dtype=np.uint8)
TERM_BYTE[65:91] += 32
TERM_BYTE[:65] = TERM_BYTE[91:97] = TERM_BYTE[123:128] = 0
WORD = 8


def lay_out(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes with a gap behind each text, terms' starts, their lengths, the text of each)."""
    sizes = np.diff(offsets)
    at = np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)
    spread = np.zeros(len(data) + len(sizes) + WORD, np.uint8)
    spread[at] = TERM_BYTE[data]
    starts, ends = runs(spread > 0)
    return spread, starts, ends - starts, np.searchsorted(offsets[1:] + np.arange(len(sizes)), starts, "right")


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order of rows by several unsigned keys, the first one leading; equal rows stay as they are.

    Sorts by 16 bits at a time from the last to the first, each a linear pass.
    """
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, 8 * key.itemsize, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _count(changes: list[np.ndarray], text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of runs of equal sorted rows, their lengths, and how many texts each run spans."""
    new = np.ones(len(text), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in changes])
    first = np.flatnonzero(new)
    new[1:] |= text[1:] != text[:-1]
    return first, np.diff(np.append(first, len(text))), np.add.reduceat(new, first, dtype=np.int64)


def count_terms(data: np.ndarray, offsets: np.ndarray, group: np.ndarray
                ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (terms, group, occurrences, texts that hold it), each term and group once; ``group`` has one value per text."""
    spread, starts, lengths, text = lay_out(data, offsets)
    groups = group.astype(np.uint32)
    windows = np.ndarray(len(spread) - WORD + 1, ">u8", spread, strides=(1,))
    for words in (1, 2):
        chosen = np.flatnonzero((lengths > (words - 1) * WORD) & (lengths <= words * WORD))
        if not len(chosen):
            continue
        at, size, doc = starts[chosen], lengths[chosen], text[chosen]
        unused = np.uint64(8) * (words * WORD - size).astype(np.uint64)
        keys = [windows[at + WORD * w].astype(np.uint64) for w in range(words)]
        keys[-1] = (keys[-1] >> unused) << unused
        order = radix_order([*keys, groups[doc]])
        keys, doc = [k[order] for k in keys], doc[order]
        first, counts, docs = _count([*keys, groups[doc]], doc)
        terms = np.stack([k[first] for k in keys], axis=1).astype(">u8").view(f"S{words * WORD}")[:, 0]
        yield terms, group[doc[first]], counts, docs
    width = 2 * WORD
    while (lengths > width).any():
        chosen = np.flatnonzero((lengths > width) & (lengths <= 2 * width))
        width *= 2
        if not len(chosen):
            continue
        at, size, doc = starts[chosen], lengths[chosen], text[chosen]
        if len(spread) < at[-1] + width:
            spread = np.concatenate((spread, np.zeros(width, np.uint8)))
        rows = np.lib.stride_tricks.sliding_window_view(spread, width)[at]
        rows[np.arange(width) >= size[:, None]] = 0
        terms = rows.view(f"S{width}")[:, 0]
        order = np.argsort(groups[doc], kind="stable")
        order = order[np.argsort(terms[order], kind="stable")]
        terms, doc = terms[order], doc[order]
        first, counts, docs = _count([terms, groups[doc]], doc)
        yield terms[first], group[doc[first]], counts, docs
