"""Language identification by a bidirectional recurrent network over bytes.

Gated recurrent units read a text forwards and backwards.  Both states give a language
distribution at every byte, and a document gets the mean of these distributions' logarithms.
The network is trained in numpy by backpropagation through time.

Long texts are read in windows that follow each other without gaps.  Arrays are laid out as
(units, windows), so that each gate is one contiguous block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import byte_values, held_out, read_table, with_columns

UNITS = 10
CODES = 8  # numbers that stand for a byte
WINDOW = 96  # bytes read from one starting state
LANES = 2048  # windows read side by side
SAMPLES = 800  # training snippets per language
STEPS = 300
BATCH = 96
SNIPPET = 64  # characters of a training snippet


class Reader:
    """Gated recurrent unit for one direction; the first two thirds of its rows are the gates."""

    def __init__(self, rng: np.random.Generator):
        self.inputs = rng.normal(0, 0.4, (3 * UNITS, CODES)).astype(np.float32)
        self.states = rng.normal(0, 0.3, (3 * UNITS, UNITS)).astype(np.float32)

    def read(self, codes: np.ndarray, keep: bool = False):
        """States after each step for byte codes of shape (steps, windows, CODES)."""
        g, (length, lanes, _) = 2 * UNITS, codes.shape
        h = np.zeros((UNITS, lanes), np.float32)
        out, saved = np.empty((length, UNITS, lanes), np.float32), []
        for t in range(length):
            x = self.inputs @ codes[t].T
            u = self.states @ h
            gates = x[:g]
            gates += u[:g]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            reset, update = gates[:UNITS], gates[UNITS:]
            new = x[g:]
            new += reset * u[g:]
            np.tanh(new, out=new)
            before, h = h, out[t]
            np.subtract(before, new, out=h)
            h *= update
            h += new
            if keep:
                saved.append((before, reset, update, new, u[g:]))
        return (out, saved) if keep else out

    def gradients(self, codes: np.ndarray, saved: list, outer: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Gradients of the codes, and of inputs and states, given those of the states after each step."""
        d_codes, d_inputs, d_states = np.empty_like(codes), np.zeros_like(self.inputs), np.zeros_like(self.states)
        back = np.zeros_like(outer[0])
        for t in range(len(codes) - 1, -1, -1):
            before, reset, update, new, u = saved[t]
            dh = outer[t] + back
            d_new = dh * (1 - update) * (1 - new * new)
            # gates are (1 + tanh(a)) / 2, so their slope is 2 g (1 - g)
            d_update = dh * (before - new) * 2 * update * (1 - update)
            d_reset = d_new * u * 2 * reset * (1 - reset)
            d_u, d_x = np.concatenate([d_reset, d_update, d_new * reset]), np.concatenate([d_reset, d_update, d_new])
            back = dh * update + self.states.T @ d_u
            d_states += d_u @ before.T
            d_inputs += d_x @ codes[t]
            d_codes[t] = d_x.T @ self.inputs
        return d_codes, [d_inputs, d_states]


class LanguageModel:
    """Two readers and the layer that turns their states into language scores."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.codes = rng.normal(0, 0.5, (256, CODES)).astype(np.float32)
        self.forward, self.backward = Reader(rng), Reader(rng)
        self.output = rng.normal(0, 0.3, (len(languages), 2 * UNITS)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def _weights(self) -> list[np.ndarray]:
        return [self.codes, self.forward.inputs, self.forward.states, self.backward.inputs, self.backward.states,
                self.output, self.bias]

    def train(self, texts: list[bytes], targets: list[int], steps: int = STEPS, seed: int = 11) -> None:
        """Fit with Adam; each language is drawn equally often."""
        rng = np.random.default_rng(seed)
        targets = np.array(targets)
        padded = np.zeros((len(texts), WINDOW), np.uint8)
        for i, text in enumerate(texts):
            padded[i, :len(text[:WINDOW])] = np.frombuffer(text[:WINDOW], np.uint8)
        share = 1 / np.bincount(targets, minlength=len(self.languages))[targets]
        drawn = rng.choice(len(texts), (steps, BATCH), p=share / share.sum())
        first, second = ([np.zeros_like(w) for w in self._weights()] for _ in range(2))
        for step, rows in enumerate(drawn, 1):
            bytes_ = padded[rows].T
            codes = self.codes[bytes_]
            a, saved_a = self.forward.read(codes, keep=True)
            b, saved_b = self.backward.read(codes[::-1], keep=True)
            states = np.concatenate([a, b[::-1]], axis=1)
            error = _softmax(self.output @ states + self.bias)
            error[:, targets[rows], np.arange(BATCH)] -= 1
            error *= (bytes_ > 0)[:, None] / max((bytes_ > 0).sum(), 1)
            d_states = self.output.T @ error
            d_ahead, ahead = self.forward.gradients(codes, saved_a, d_states[:, :UNITS])
            d_behind, behind = self.backward.gradients(codes[::-1], saved_b, d_states[::-1, UNITS:])
            d_codes = np.zeros_like(self.codes)
            np.add.at(d_codes, bytes_.ravel(), (d_ahead + d_behind[::-1]).reshape(-1, CODES))
            d_output = (error @ states.transpose(0, 2, 1)).sum(axis=0)
            found = [d_codes, *ahead, *behind, d_output, error.sum(axis=(0, 2))[:, None]]
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            for weight, slope, m, v in zip(self._weights(), found, first, second, strict=True):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                weight -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def position_scores(self, windows: np.ndarray) -> np.ndarray:
        """Log-probability of each language at each byte, for bytes of shape (steps, windows)."""
        codes = np.take(self.codes, windows, axis=0)
        scores = self.output[:, :UNITS] @ self.forward.read(codes)
        scores += (self.output[:, UNITS:] @ self.backward.read(codes[::-1]))[::-1]
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def document_scores(self, texts: list[bytes]) -> np.ndarray:
        """Pooled probability of each language for each text; texts without bytes get zeros."""
        sizes = np.array([len(t) for t in texts], np.int64)
        counts = -(-sizes // WINDOW)
        windows = np.zeros((int(counts.sum()), WINDOW), np.uint8)
        flat, places = windows.reshape(-1), np.cumsum(counts) - counts
        for text, place in zip(texts, places, strict=True):
            flat[place * WINDOW:place * WINDOW + len(text)] = np.frombuffer(text, np.uint8)
        totals = np.zeros((len(self.languages), len(windows)))
        for low in range(0, len(windows), LANES):
            part = np.ascontiguousarray(windows[low:low + LANES].T)
            scores = self.position_scores(part)
            if part[-1].all():
                totals[:, low:low + LANES] = scores.sum(axis=0)
            else:
                totals[:, low:low + LANES] = np.einsum("tkb,tb->kb", scores, (part > 0).astype(np.float32))
        owner = np.repeat(np.arange(len(texts)), counts)
        pooled = np.stack([np.bincount(owner, row, len(texts)) for row in totals], axis=1)
        return _softmax(pooled / np.maximum(sizes, 1)[:, None]) * (sizes > 0)[:, None]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit_language(docs: DataFrame, text: str = "text", language: str = "lang", doc_id: str = "doc_id",
                 samples: int = SAMPLES) -> LanguageModel | None:
    """Train on snippets from up to `samples` documents of each language that are not held out.

    Documents are chosen by hashed id, and each snippet starts at a hashed place of its text.
    Returns None if no document has a text and a language.
    """
    place = F.pmod(F.xxhash64(doc_id), F.greatest(F.length(text) - SNIPPET, F.lit(1))).cast("int") + 1
    snippets = (docs.where(F.col(text).isNotNull() & F.col(language).isNotNull() & ~held_out(doc_id))
                .select(F.col(language).alias("language"), F.substring(F.col(text), place, F.lit(SNIPPET)).alias("snippet"),
                        F.xxhash64(doc_id, F.lit(3)).alias("draw")))
    chosen = (snippets.withColumn("n", F.row_number().over(Window.partitionBy("language").orderBy("draw", "snippet")))
              .where(F.col("n") <= samples).orderBy("language", "n").select("language", "snippet").collect())
    if not chosen:
        return None
    languages = sorted({row.language for row in chosen})
    model = LanguageModel(languages)
    model.train([row.snippet.encode() for row in chosen], [languages.index(row.language) for row in chosen])
    return model


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `lang_pred` and its probability `score` for every whole text.

    Null texts, texts without a letter, and all texts if there is no model get `und` and
    score 0.  Columns of the same names are replaced.
    """
    def run(texts):
        values = byte_values(texts)
        usable = [bool(model) and any(map(str.isalpha, v.decode())) for v in values]
        if not any(usable):
            return [pa.array(["und"] * len(values)), np.zeros(len(values))]
        scores = model.document_scores(values)
        best = scores.argmax(axis=1)
        return [[model.languages[k] if ok else "und" for k, ok in zip(best, usable, strict=True)],
                np.where(usable, scores.max(axis=1), 0.0)]

    return with_columns(docs, text, "lang_pred string, score double", lambda: run, keep)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    return identify_language(docs, fit_language(docs), keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
