"""Encoding into pieces of a SentencePiece BPE vocabulary, with merge dropout, and decoding.

Encoding merges neighbouring pieces in order of the vocabulary's merge ranks.  With dropout,
each candidate merge that comes up is skipped with a fixed probability, so one text has many
segmentations.  The draws come from a hash of the seed, the text and the word's place in it,
so the result depends neither on partitions nor on retried tasks.  Characters outside the
vocabulary become byte pieces.  Every segmentation decodes to the exact text.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.common import pieces, read_table

DROPOUT = 0.1
SEED = 42
MODEL_FILE = "piece_bpe_32k.model"
LANES = 16384  # words merged side by side
PIECE_BYTES = 2 << 20  # bytes of text encoded at once
COMMON = 384  # character codes below this one have a plain table of pairs
IDS_AT_ONCE = 1 << 19  # ids decoded at once
LONG = 200  # longer words are merged one by one with a heap


@dataclass
class Vocabulary:
    """Pieces of a BPE model, written with spaces for the mark that SentencePiece uses."""

    ids: dict[str, int]
    ranks: dict[str, float]
    byte_ids: list[int]
    texts: list[bytes]  # what each id decodes to

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model file.  It needs a piece for every byte, else decoding could lose text."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, ranks, byte_ids, texts = {}, {}, [-1] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                texts.append(b"")
            else:
                plain = piece.replace("▁", " ")
                ids[plain], ranks[plain] = i, -model.get_score(i)
                texts.append(plain.encode())
        if -1 in byte_ids:
            raise ValueError(f"{path} has no pieces for single bytes")
        return cls(ids, ranks, byte_ids, texts)

    def segment(self, word: str, skips) -> tuple[list[int], int]:
        """Piece ids of one word, and how many candidate merges came up.

        `skips[i]` tells whether the i-th candidate is passed over.
        """
        ranks, parts = self.ranks, list(word)
        size = len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda = [(ranks[pair], i, pair) for i in range(size - 1) if (pair := parts[i] + parts[i + 1]) in ranks]
        heapq.heapify(agenda)
        seen = 0
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not parts[i] or j >= size or len(parts[i]) + len(parts[j]) != len(pair):
                continue  # one of the two has merged meanwhile
            seen += 1
            if skips[seen - 1]:
                continue
            parts[i], parts[j] = pair, ""
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (new := pair + parts[k]) in ranks:
                    heapq.heappush(agenda, (ranks[new], i, new))
            if (h := before[i]) >= 0 and (new := parts[h] + pair) in ranks:
                heapq.heappush(agenda, (ranks[new], h, new))
        found = []
        for part in parts:
            if part:
                known = self.ids.get(part)
                found += [known] if known is not None else [self.byte_ids[b] for b in part.encode()]
        return found, seen

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts of many segmentations; `counts` has the number of ids of each.

        The space that encoding put first is taken off.  Ids that don't form valid text, which
        encoding never gives, decode to replacement characters.
        """
        sizes = np.array([len(t) for t in self.texts], np.int32)
        source, places = np.frombuffer(b"".join(self.texts), np.uint8), np.cumsum(sizes, dtype=np.int32) - sizes
        starts, lengths = places[ids], sizes[ids]
        rows = np.concatenate([[0], np.cumsum(counts)])
        first = rows[:-1][counts > 0]
        cut = np.minimum(lengths[first], 1)
        starts[first] += cut
        lengths[first] -= cut
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int32)]).astype(np.int32)
        data = source[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1], dtype=np.int32)]
        texts = pa.StringArray.from_buffers(len(counts), pa.py_buffer(ends[rows]), pa.py_buffer(data))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array([t.decode(errors="replace") for t in texts.cast(pa.binary()).to_pylist()], pa.string())
        return texts


def draws(keys: np.ndarray, share: float) -> np.ndarray:
    """For each key a number of 64 bits, each bit set with probability `share`."""
    state = keys + np.uint64(0x9E3779B97F4A7C15)
    result = np.zeros(len(keys), np.uint64)
    digits = round(share * 1024)
    for digit in range(10):  # binary digits of the probability, the last one first
        state = _mixed(state)
        result = result | state if digits >> digit & 1 else result & state
    return result if digits < 1024 else ~result


def _mixed(x: np.ndarray) -> np.ndarray:
    """The finishing steps of the SplitMix64 generator."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PairTable:
    """Looks up which symbol two neighbouring symbols merge into.

    Symbols are the pieces that merging can make, in order of rank, then single characters.  The
    table is a hash table with linear probing over arrays, so many pairs are looked up at once.
    """

    SLOTS = 1 << 20

    def __init__(self, vocabulary: Vocabulary):
        merged = sorted((p for p in vocabulary.ids if len(p) > 1), key=vocabulary.ranks.__getitem__)
        symbols = merged + sorted({c for p in vocabulary.ids for c in p})
        number = {p: i for i, p in enumerate(symbols)}
        self.none = len(symbols)
        self.ids = np.array([vocabulary.ids.get(p, -1) for p in symbols] + [-1], np.int32)
        self.of_code = np.full(0x110000, self.none, np.int32)
        for symbol in symbols[len(merged):]:
            self.of_code[ord(symbol)] = number[symbol]
        pairs = [(number[p[:i]] << 20 | number[p[i:]], number[p]) for p in merged for i in range(1, len(p))
                 if p[:i] in number and p[i:] in number]
        # Neighbours of one byte or two each are looked up in a plain table, as most first pairs are.
        self.near = np.full((COMMON, COMMON), self.none, np.int32)
        for p in merged:
            if len(p) == 2 and max(p) < chr(COMMON):
                self.near[ord(p[0]), ord(p[1])] = number[p]
        self.keys, self.values = np.full(self.SLOTS, -1, np.int64), np.full(self.SLOTS, self.none, np.int32)
        keys, values = np.array(pairs, np.int64).reshape(-1, 2).T
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] < 0)
            first = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            rest = np.delete(np.arange(len(keys)), first)
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) % self.SLOTS

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)

    def first_pairs(self, codes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """What each character merges into with the next one."""
        found = np.full(len(codes), self.none, np.int32)
        left, right = codes[:-1], codes[1:]
        rare = np.maximum(left, right) >= COMMON
        found[:-1] = self.near[np.minimum(left, COMMON - 1), np.minimum(right, COMMON - 1)]
        at = np.flatnonzero(rare)
        found[at] = self.merge(symbols[at], symbols[at + 1])
        return found

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged symbols, `none` where a pair doesn't merge."""
        keys = left.astype(np.int64) << 20 | right
        slots = self._slots(keys)
        there = self.keys[slots]
        found = self.values[slots]
        wrong = np.flatnonzero(there != keys)
        found[wrong] = self.none
        wrong = wrong[there[wrong] >= 0]
        slots, keys = slots[wrong], keys[wrong]
        while len(wrong):
            slots = (slots + 1) % self.SLOTS
            there = self.keys[slots]
            hit = there == keys
            found[wrong[hit]] = self.values[slots[hit]]
            on = ~hit & (there >= 0)
            wrong, slots, keys = wrong[on], slots[on], keys[on]
        return found


class Encoder:
    """Encodes many texts at once: words of similar length are merged side by side in matrices."""

    def __init__(self, vocabulary: Vocabulary, dropout: float, seed: int):
        self.vocabulary, self.dropout, self.seed = vocabulary, dropout, seed
        self.pairs = PairTable(vocabulary)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        # Pieces hold spaces at their start only, and line feeds not at all, unless the model differs.
        self.whole = any(" " in p.lstrip(" ") or "\n" in p and len(p) > 1 for p in vocabulary.ids)

    def _word_starts(self, codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where words begin: at texts, line feeds, what follows these, and runs of spaces."""
        begins = np.zeros(len(codes), bool)
        if not self.whole:
            line, space = codes == 10, codes == 32
            begins |= line
            begins[1:] |= line[:-1] | space[1:] & ~space[:-1]
        begins[texts] = True
        return np.flatnonzero(begins)

    def _merge(self, symbols: np.ndarray, pairs: np.ndarray, keys: np.ndarray) -> None:
        """Merge the rows of a matrix in place; symbols that are used up become -1.

        `pairs` holds what each symbol merges into with the next one.
        """
        none, merge = self.pairs.none, self.pairs.merge
        count, width = symbols.shape[0], symbols.shape[1] + 2  # one empty column on either side
        flat = np.full((count, width), none, np.int32)
        flat[:, 1:-1] = symbols
        agenda = np.full((count, width), none, np.int32)
        agenda[:, 1:-2] = pairs[:, :-1]
        grid, flat = agenda, flat.ravel()
        agenda = agenda.ravel()
        after = np.arange(1, count * width + 1, dtype=np.int32)
        before = np.arange(-1, count * width - 1, dtype=np.int32)
        rows, step = np.arange(count), 0
        while True:
            best = grid[rows].argmin(axis=1)
            at = rows * width + best
            new = agenda[at]
            on = new < none
            rows, at, new = rows[on], at[on], new[on]
            if not len(rows):
                break
            if step % 64 == 0:
                drawn = draws(keys + np.uint64(step), self.dropout) if self.dropout else np.zeros(count, np.uint64)
            skip = (drawn[rows] >> np.uint64(step % 64) & np.uint64(1)).astype(bool)
            step += 1
            agenda[at[skip]] = none
            at, new = at[~skip], new[~skip]
            gone = after[at]
            following, ahead = after[gone], before[at]
            flat[at], flat[gone], agenda[gone] = new, -1, none
            after[at], before[following] = following, at
            agenda[at] = merge(new, flat[following])
            agenda[ahead] = merge(flat[ahead], new)
        symbols[:] = flat.reshape(count, width)[:, 1:-1]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in one array, and the number of each text's ids."""
        codes = np.frombuffer("".join(" " + t if t else "" for t in texts).encode("utf-32-le"), np.uint32).astype(np.int32)
        sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        if not len(codes):
            return np.zeros(0, np.int32), sizes
        ends = np.cumsum(sizes)
        starts = self._word_starts(codes, (ends - sizes)[sizes > 0])
        lengths = np.diff(np.append(starts, len(codes)))
        owner = np.searchsorted(ends, starts, side="right")
        seeds = np.array([xxhash.xxh64_intdigest(t.encode(), self.seed) for t in texts], np.uint64)
        place = (starts - (ends - sizes)[owner]).astype(np.uint64)
        keys = _mixed(seeds[owner] + place * np.uint64(0xD1B54A32D192ED03))

        symbols = self.pairs.of_code[codes]
        pairs = self.pairs.first_pairs(codes, symbols)
        pairs[starts[1:] - 1] = self.pairs.none
        order = np.argsort(lengths, kind="stable")
        edges = np.searchsorted(lengths[order], [1, 4, 6, 8, 10, 12, 16, 24, 40, 80, LONG], side="right")
        for low, high in zip(edges, edges[1:]):
            for first in range(low, high, LANES):
                words = order[first:min(first + LANES, high)]
                width = int(lengths[words].max())
                cells = starts[words][:, None] + np.arange(width)
                inside = np.arange(width) < lengths[words][:, None]
                block, first_pairs = (np.where(inside, x[np.minimum(cells, len(x) - 1)], self.pairs.none) for x in (symbols, pairs))
                self._merge(block, first_pairs, keys[words])
                symbols[cells[inside]] = block[inside]
        used = symbols >= 0
        ids = self.pairs.ids[symbols]
        single = np.flatnonzero((ids < 0) & used & (codes < 0x80))
        ids[single] = self.byte_ids[codes[single]]
        if edges[-1] == len(order) and not (used & (ids < 0)).any():
            before = np.concatenate([[0], np.cumsum(used, dtype=np.int32)])
            return ids[used], np.diff(before[np.append(ends - sizes, len(codes))])
        ids[~used] = -2  # merged away; -1 needs several bytes
        return self._with_bytes(ids, codes, order[edges[-1]:], starts, lengths, keys, ends - sizes)

    def _with_bytes(self, ids, codes, long_words, starts, lengths, keys, texts) -> tuple[np.ndarray, np.ndarray]:
        """Put in bytes for unknown characters and the ids of very long words; count ids per text."""
        counts = np.where(ids == -1, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), (ids >= 0).astype(np.int64))
        longs = []
        for word in long_words:
            a, n = starts[word], lengths[word]
            more = draws(keys[word] + np.arange(0, 3 * n, 64, dtype=np.uint64), self.dropout)
            found, _ = self.vocabulary.segment(codes[a:a + n].astype(np.uint32).tobytes().decode("utf-32-le"),
                                               np.unpackbits(more.view(np.uint8), bitorder="little"))
            counts[a:a + n] = 0
            counts[a] = len(found)
            longs.append((a, found))
        ends = np.cumsum(counts)
        out = np.empty(int(ends[-1]), np.int32)
        plain = (ids >= 0) & (counts == 1)
        out[ends[plain] - 1] = ids[plain]
        unknown = np.flatnonzero((ids == -1) & (counts > 0))
        for k in range(4):  # the k-th byte from the end of each unknown character
            has = unknown[counts[unknown] > k]
            code, size = codes[has], counts[has]
            rest = code >> 6 * k
            lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[np.minimum(size, 4)]
            out[ends[has] - 1 - k] = self.byte_ids[np.where(k + 1 == size, lead | rest, 0x80 | rest & 0x3F)]
        for a, found in longs:
            out[ends[a] - len(found):ends[a]] = found
        before = np.concatenate([[0], ends])
        return out, np.diff(before[np.append(texts, len(codes))])


def _append(df: DataFrame, column: str, added: str, make, parts, keep: list[str]) -> DataFrame:
    """`df` with one more column; `parts` cuts batches, and `make` runs once per task."""
    new = StructType.fromDDL(added)
    kept = [c for c in keep if c.lower() != new[0].name.lower()]
    schema = StructType([df.schema[c] for c in kept] + new.fields)

    def run(batches):
        work = make()
        for batch in batches:
            for part in parts(batch):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), work(part.column(column))], schema.names)

    return df.select(*dict.fromkeys([*kept, column])).mapInArrow(run, schema)


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", dropout: float = DROPOUT, seed: int = SEED,
                  keep: list[str] | None = None) -> DataFrame:
    """Add `piece_ids` for each whole text.

    Another `seed` gives other segmentations; `dropout` 0 gives the usual one.  Null texts have
    null ids and empty texts none.  Equal texts are segmented alike.  `keep` names the columns to
    keep (default: all); a column called `piece_ids` is replaced.
    """
    def make():
        encoder = Encoder(vocabulary, dropout, seed)

        def run(texts):
            ids, counts = encoder.encode([t or "" for t in texts.to_pylist()])
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids), mask=texts.is_null() if texts.null_count else None)

        return run

    return _append(docs, text, "piece_ids array<int>", make, lambda batch: pieces(batch, text, PIECE_BYTES),
                   docs.columns if keep is None else keep)


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", keep: list[str] | None = None) -> DataFrame:
    """Add `decoded`, the text that the ids stand for; null ids give null."""
    def parts(batch):
        ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            end = max(int(np.searchsorted(ends, done + IDS_AT_ONCE, side="right")), start + 1)
            yield batch.slice(start, end - start)
            start = end

    def make():
        def run(lists):
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            texts = vocabulary.decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
            return pc.if_else(lists.is_valid(), texts, None)

        return run

    return _append(encoded, ids, "decoded string", make, parts, encoded.columns if keep is None else keep)


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """The vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them again."""
    vocabulary = default_vocabulary()
    encoded = encode_pieces(read_table(spark, folder, "documents"), vocabulary, keep=["doc_id"])
    return decode_pieces(encoded, vocabulary).withColumn("n_pieces", F.size("piece_ids"))
