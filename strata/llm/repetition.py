"""Quality rules on repetition inside a document, found with a suffix array over its words.

Suffixes of all documents in a batch are sorted together by prefix doubling; a suffix never
compares equal to one of another document.  The longest common prefix of each suffix with
its neighbours gives the longest repeat that starts there.  These spans together are the
maximal repeated substrings of the document.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from strata.llm.common import byte_values, read_table, with_columns

MIN_WORDS = 50  # a kept document has this many words at least
MAX_WINDOW_PERCENT = 50  # words in three-word windows that occur twice or more
REPEAT_WORDS = 5  # shortest repeat that counts as one
MAX_COVERED = 0.3  # share of words inside repeats
MAX_REPEAT = 300  # words of the longest repeat

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_LINE_WITH_WORD = re.compile(rb"[^ \t\n\v\f\r]")


def longest_repeats(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """For each position, the words in the longest string that starts there and occurs elsewhere
    in the same document.  `words` holds word numbers, `document` rising document numbers."""
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    end = np.searchsorted(document, document, side="right")
    order = np.lexsort((words, document))
    changes = np.concatenate([[True], (np.diff(words[order]) != 0) | (np.diff(document[order]) != 0)])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(changes, np.arange(n), 0))
    levels, step = [rank], 1
    # Only suffixes that still share their rank with another one need longer prefixes.
    while True:
        same = ~changes
        open_ = same | np.append(same[1:], False)
        at = order[open_]
        if not len(at):
            break
        slots = np.flatnonzero(open_) if step == 1 else slots[open_]
        following = np.where(at + step < end[at], rank[np.minimum(at + step, n - 1)] + 1, 0)
        by = np.lexsort((following, rank[at]))
        order, following = at[by], following[by]
        old = rank[order]
        changes = np.concatenate([[True], (np.diff(old) != 0) | (np.diff(following) != 0)])
        rank = rank.copy()
        rank[order] = np.maximum.accumulate(np.where(changes, slots, 0))
        step *= 2
        levels.append(rank)
    suffixes = np.argsort(rank)
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(n - 1, np.int64)
    left = levels[0][a] == levels[0][b]  # neighbours that share a first word
    a, b, found = a[left], b[left], np.zeros(int(left.sum()), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        i, j = a + found, b + found
        inside = (i < end[a]) & (j < end[b])
        i, j = np.minimum(i, n - 1), np.minimum(j, n - 1)
        # Equal ranks mean equal prefixes of this length, or two suffixes that are cut off alike.
        equal = inside & (levels[level][i] == levels[level][j]) & (np.maximum(i, j) + (1 << level) <= end[a])
        found += equal.astype(np.int64) << level
    common[left] = found
    np.maximum.at(longest, suffixes[:-1], common)
    np.maximum.at(longest, suffixes[1:], common)
    return longest


def covered(longest: np.ndarray, least: int, width: int | None = None) -> np.ndarray:
    """Positions inside repeats of at least `least` words, or inside their first `width` words."""
    places = np.arange(len(longest))
    reach = np.where(longest >= least, places + (longest if width is None else width), 0)
    return np.maximum.accumulate(reach) > places if len(reach) else np.zeros(0, bool)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if _LINE_WITH_WORD.search(line)]
    return len(lines) - len(set(lines))


def _measures(texts) -> list:
    values = byte_values(texts)
    split = [v.split() for v in values]
    counts = np.array([len(w) for w in split], np.int64)
    flat = np.empty(int(counts.sum()), object)
    flat[:] = [w for words in split for w in words]
    document = np.repeat(np.arange(len(values)), counts)
    longest = longest_repeats(pd.factorize(flat)[0], document)

    def per_document(x):
        return np.bincount(document, x, len(values)).astype(np.int64)

    windows = per_document(covered(longest, 3, 3))
    inside = per_document(covered(longest, REPEAT_WORDS))
    top = np.zeros(len(values), np.int64)
    np.maximum.at(top, document, longest)
    failed = (counts < MIN_WORDS) | (100 * windows > MAX_WINDOW_PERCENT * counts)
    share = inside / np.maximum(counts, 1)
    chars = [len(b"".join(w).decode()) for w in split]
    symbols = [len(v) - len(v.translate(None, _SYMBOLS)) for v in values]
    return [counts, chars, symbols, [_repeated_lines(v) for v in values], windows, share, top, failed,
            ~failed & (share <= MAX_COVERED) & (top <= MAX_REPEAT)]


def repetition_rules(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add word, symbol and repetition counts of each whole text and the verdict `kept`.

    Words are separated by ASCII white space.  A document fails the base rules when it has
    under 50 words or over half of them lie in repeated three-word windows.  It is kept
    if it passes and repeats of five words or more cover at most 30 % of it, the longest having
    at most 300 words.  Null and empty texts have no words and fail.  Repeated rows get equal
    results; columns of the same names are replaced.
    """
    return with_columns(docs, text, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                    "n_repeat_words long, repeat_share double, longest_repeat long, "
                                    "base_failed boolean, kept boolean", lambda: _measures, keep)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    return repetition_rules(read_table(spark, folder, "documents"), keep=["doc_id"])
