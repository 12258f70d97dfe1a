"""Identify languages with interpolated Kneser-Ney models of character 4-grams.

Each language's model is a set of sorted arrays: n-grams packed into 64-bit keys, with their
probabilities, and contexts with the weight they pass on to shorter ones. A text gets the
language with the lowest cross-entropy per letter. Texts that fit none are rejected by a
limit learnt from known texts that the counts leave out, allowing for a text's length.

Models are learnt from about ``sample`` texts per language, whole ones, and keep all their
n-grams; the counts are sums made by Spark. The sample bounds the model and what is sent to the
tasks, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.executors import ship_by_value

ship_by_value(__name__)

UNKNOWN = "und"
SLICE = 1 << 19
LEAST_TEXTS = 50  # different texts of a language from which some are set aside
_LETTER: list[np.ndarray] = []
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def letters() -> np.ndarray:
    """For each code point: 16 bits that stand for it if it is a letter, else a space.

    Letters above 2**16 are folded into the private use area, which has no letters, so they
    never pass for a space or for a letter below.
    """
    if not _LETTER:
        codes = ((i if i < 1 << 16 else 0xE000 + i % 6400) if chr(i).isalpha() else 32 for i in range(0x110000))
        _LETTER.append(np.fromiter(codes, np.uint16, 0x110000))
    return _LETTER[0]


def grams(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of the texts: (first row, packed 4-grams that end in a letter, where each text's begin and the total)."""
    first = 0
    while first < len(texts):
        after, size = first, 0
        while after < len(texts) and (after == first or size + len(texts[after] or "") <= SLICE):
            size += len(texts[after] or "") + 3
            after += 1
        own = [("   " + (t or "").lower()) for t in texts[first:after]]
        codes = np.frombuffer("".join(own).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = letters()[codes].astype(np.uint64)
        ends = np.cumsum([0] + [len(t) for t in own])
        packed = codes.copy()
        for back in (1, 2, 3):
            packed[back:] |= codes[:-back] << np.uint64(16 * back)
        at = np.flatnonzero(codes != 32)
        yield first, packed[at], np.searchsorted(at, ends)
        first = after


def _level(keys: np.ndarray, counts: np.ndarray, lower) -> Level:
    """Interpolated probabilities of sorted n-grams and the weights that their contexts leave to ``lower``."""
    ones, twos = (counts == 1).sum(), (counts == 2).sum()
    discount = min(0.95, max(0.1, ones / max(1, ones + 2 * twos)))
    contexts, of = np.unique(keys >> np.uint64(16), return_inverse=True)
    total, distinct = np.bincount(of, counts), np.bincount(of)
    left = discount * distinct / total
    return keys, (counts - discount) / total[of] + left[of] * lower(keys), contexts, left


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


class CharacterModel:
    """An interpolated Kneser-Ney model of one language: its levels from 1 to 4 characters."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        tables = [(keys[order], counts[order].astype(float))]
        for length in (3, 2, 1):  # below the top, an n-gram counts once for each character seen before it
            tables.append(np.unique(tables[-1][0] & np.uint64((1 << 16 * length) - 1), return_counts=True))
        self.levels: list[Level] = []
        for grams_, seen in reversed(tables):
            self.levels.append(_level(grams_, seen, self.probability))

    def probability(self, keys: np.ndarray) -> np.ndarray:
        p = np.full(len(keys), 1 / 5000)  # what any letter may get
        for length, (own, values, contexts, left) in enumerate(self.levels, 1):
            wanted = keys & np.uint64((1 << 16 * length) - 1) if length < 4 else keys
            known = _find(own, values, wanted, -1.0)
            p = np.where(known >= 0, known, p * _find(contexts, left, wanted >> np.uint64(16), 1.0))
        return p


@dataclass
class LanguageModel:
    names: list[str]
    models: list[CharacterModel]
    keys: np.ndarray  # all n-grams of all languages, sorted, and their bits in each language
    bits: np.ndarray
    usual: np.ndarray  # by language: mean entropy, its variance between texts, and the variance of one letter
    limit: float = np.inf
    sharpness: float = 1.0

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(bits per letter in each language, number of letters) of each text."""
        out, n = np.zeros((len(texts), len(self.names))), np.zeros(len(texts), np.int64)
        for first, found, at in grams(texts):
            where = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            new = self.keys[where] != found
            unseen, back = np.unique(found[new], return_inverse=True)
            counts = np.diff(at)
            full = np.flatnonzero(counts)
            n[first:first + len(counts)] = counts
            for k, model in enumerate(self.models):
                bits = self.bits[k][where]
                bits[new] = -np.log2(model.probability(unseen))[back]
                if len(full):
                    out[first + full, k] = np.add.reduceat(bits, at[:-1][full], dtype=float) / counts[full]
        return out, n

    def excess(self, entropy: np.ndarray, n: np.ndarray, k: np.ndarray) -> np.ndarray:
        """How many deviations above the language's usual entropy, for texts of this length."""
        mean, between, single = self.usual[k].T
        return (entropy - mean) / np.sqrt(between + single / np.maximum(n, 1))

    def judge(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(index of the language, score, accepted, number of letters)."""
        entropy, n = self.entropies(texts)
        best = entropy.argmin(1)
        lowest = entropy.min(1)
        weight = self.sharpness * np.sqrt(n)[:, None]
        score = 1 / np.exp(-weight * (entropy - lowest[:, None])).sum(1)
        return best, score, (n > 0) & (self.excess(lowest, n, best) <= self.limit), n


def learn_languages(docs: DataFrame, sample: int = 1500, language_column: str = "lang",
                    text_column: str = "text") -> LanguageModel | None:
    """Learn from the rows that have a language; None if there are none with letters."""
    known = docs.select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text")).where(
        "lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, int(min(1, sample / n) * 1_000_000))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    chosen = known.where(place < share[F.col("lang")])
    # Languages with few different texts are learnt from all of them.
    distinct = chosen.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).where(F.col("n") >= LEAST_TEXTS)
    enough = [r["lang"] for r in distinct.collect()]
    chosen = chosen.withColumn("held", F.col("lang").isin(enough) & (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            texts = np.array(batch.column(1).to_pylist(), object)
            for name in dict.fromkeys(names):
                for _, found, _ in grams(list(texts[names == name])):
                    keys, counts = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)),
                                                      pa.array(counts)], ["lang", "gram", "n"])

    counted = chosen.where("not held").select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    if not len(table):
        return None
    names, models, spread = sorted(table["lang"].unique()), [], []
    for name in names:
        own = table[table["lang"] == name]
        keys, counts = own["gram"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy()
        models.append(CharacterModel(keys, counts))
        bits = -np.log2(models[-1].probability(keys))
        mean = np.average(bits, weights=counts)
        spread.append((mean, 0.05, np.average((bits - mean) ** 2, weights=counts) + 1e-3))
    union = np.unique(table["gram"].to_numpy(np.int64).view(np.uint64))
    model = LanguageModel(names, models, union, np.stack([-np.log2(m.probability(union)) for m in models]).astype(np.float32),
                          np.array(spread))
    _calibrate(model, chosen.where("held"))
    return model


def _calibrate(model: LanguageModel, held: DataFrame) -> None:
    """Set the usual entropies, the limit for rejection and the scores' sharpness from texts that weren't counted."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropy, n = model.entropies(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(entropy), pa.list_(pa.float64())), pa.array(n)],
                                             ["lang", "entropy", "n"])

    seen = held.select("lang", "text").mapInArrow(measure, "lang string, entropy array<double>, n long").where("n > 0").toPandas()
    seen = seen[seen["lang"].isin(model.names)]
    if not len(seen):
        return
    true = np.array([model.names.index(x) for x in seen["lang"]])
    entropy, n = np.stack(seen["entropy"]), seen["n"].to_numpy()
    own = entropy[np.arange(len(true)), true]
    for k in np.unique(true):
        mine = true == k
        if mine.sum() >= 10:
            between = own[mine].var() - np.mean(model.usual[k][2] / n[mine])
            model.usual[k] = own[mine].mean(), max(between, 0.01), model.usual[k][2]
    # Half as much again as the most unusual known texts, so that only what fits no language goes.
    model.limit = 1.5 * max(4.0, float(np.quantile(model.excess(own, n, true), 0.999)))
    margin = entropy - entropy.min(1, keepdims=True)

    def loss(sharpness: float) -> float:
        weight = np.exp(-sharpness * np.sqrt(n)[:, None] * margin)
        return -np.log(np.maximum(weight[np.arange(len(true)), true] / weight.sum(1), 1e-12)).mean()

    model.sharpness = min((2.0 ** e for e in range(-5, 4)), key=loss)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """Return the input's columns with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted``.

    Texts that are null or have no letter are ``und`` with score 0, and aren't accepted; so
    are all texts if there is no model. A rejected text still names its nearest language.
    Only the text decides. Repeated rows stay, and input columns of the new names are replaced.
    The model travels with the function that uses it, classes included, so executors need no copy of this package.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_accepted")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0), "lang_accepted": F.lit(False)})

    def judge(texts: pd.Series) -> pd.DataFrame:
        best, score, accepted, n = model.judge([t if isinstance(t, str) else None for t in texts])
        names = np.array([*model.names, UNKNOWN], object)
        return pd.DataFrame({"lang": names[np.where(n > 0, best, len(names) - 1)], "score": np.where(n > 0, score, 0.0), "accepted": accepted})

    judged = F.pandas_udf(judge, "lang string, score double, accepted boolean")(F.col(text_column).cast("string"))
    return (docs.withColumn("_judged", judged).withColumns({"lang_pred": F.col("_judged.lang"), "lang_score": F.col("_judged.score"),
                                                            "lang_accepted": F.col("_judged.accepted")}).drop("_judged"))
