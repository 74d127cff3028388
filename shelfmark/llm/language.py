"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Texts are lower-cased and cut into n-grams of one to three characters, hashed
to ``DIM`` features.  A feature's value is its share of the text's n-grams times
its inverse document frequency, so a text's score is a mean of weights over all
its n-grams.  Weights are trained with follow-the-regularised-leader (FTRL)
under an elastic-net penalty, which keeps most of them at zero; a temperature
fitted on rows apart from the training set calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 16
DIM = 1 << BITS
#: Labelled rows per language that the weights are fitted on, about; a hash of doc_id picks them.
SAMPLE_PER_LANGUAGE = 1000
#: The part of them that fits the temperature instead of the weights.
CALIBRATION_SHARE = 0.2
#: Characters handled at once; a longer text is cut into overlapping pieces whose n-grams add up.
PIECE = 1 << 18
UNDETERMINED = "und"

_MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


@dataclass
class LanguageModel:
    """``weights`` has one row per feature and one column per language; inverse document frequency is folded in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _features(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of all n-grams of ``text``, repeats included."""
    text = f" {text.lower()} "
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[max(0, start - 2) : start + PIECE].encode("utf-32-le", "replace"), np.uint32)
        one = codes * _MIX[0]
        two = one[:-1] * np.uint32(31) + codes[1:] * _MIX[1]
        three = two[:-1] * np.uint32(31) + codes[2:] * _MIX[2]
        again = 2 if start else 0
        for grams, seen in ((one, again), (two, again - 1 if again else 0), (three, 0)):
            grams = grams[seen:]
            yield ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BITS)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of this task hold each feature."""
    total, seen, n = np.zeros(DIM, np.int64), np.zeros(DIM, bool), 0
    for batch in batches:
        for text in batch.column(0):
            for grams in _features(text.as_py() or ""):
                seen[grams] = True
            total += seen
            seen[:] = False
            n += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIM + 1)), pa.array(np.append(total, n))], ["feature", "n"])


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's features and their shares."""
    for batch in batches:
        rows = []
        for text in batch.column(1):
            counts = sum((np.bincount(g, minlength=DIM) for g in _features(text.as_py() or "")), np.zeros(DIM, np.int64))
            at = np.flatnonzero(counts)
            rows.append((at.astype(np.int32), (counts[at] / counts.sum()).astype(np.float32)))
        at, shares = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(at, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32())), batch.column(2)],
            ["lang", "features", "shares", "pick"],
        )


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_ftrl(rows, target, classes, epochs=3, rate=2.0, beta=1.0, l1=1e-3, l2=1e-3, seed=0):
    """Weights and bias of multinomial logistic regression; ``rows`` are (features, values)."""
    z, n = np.zeros((DIM + 1, classes)), np.zeros((DIM + 1, classes))
    order = np.random.default_rng(seed)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / rate + l2)

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = np.append(rows[i][0], DIM), np.append(rows[i][1], 1.0)[:, None]
            w = weights(at)
            error = _softmax((x * w).sum(0))
            error[target[i]] -= 1
            g = x * error
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate
            z[at] += g - sigma * w
            n[at] += g * g
    every = weights(np.arange(DIM + 1))
    return every[:-1], every[-1]


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows with null text or lang are left out.

    Document frequencies count every row.  The weights are fitted on about
    ``per_language`` rows of each language, picked by a hash of doc_id.  No
    usable row gives a model without languages.
    """
    spark = labelled.sparkSession
    usable = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((DIM, 0), np.float32), np.zeros(0), 1.0)
    counted = usable.select("text").mapInArrow(_document_counts, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found = np.zeros(DIM + 1)
    counts = counted.toArrow()  # one row per feature, whatever the input
    found[counts["feature"].to_numpy()] = counts["n"].to_numpy()
    idf = np.log((1 + found[-1]) / (1 + found[:-1])) + 1

    chance = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    pick = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11) / float(1 << 53)).alias("pick")
    sample = usable.select("lang", "text", pick).filter(F.col("pick") < chance[F.col("lang")])
    rows = sample.mapInArrow(_sparse, "lang string, features array<int>, shares array<float>, pick double").toArrow()
    idf = idf.astype(np.float32)
    x, y = [], np.searchsorted(languages, rows["lang"].to_pylist())
    for batch in rows.to_batches():
        for at, share in zip(batch["features"], batch["shares"]):
            at = at.values.to_numpy()  # a view, not a copy
            x.append((at, share.values.to_numpy() * idf[at]))
    order = np.argsort(rows["pick"].to_numpy(), kind="stable")
    x, y = [x[i] for i in order], y[order]
    held = int(len(x) * CALIBRATION_SHARE)
    weights, bias = fit_ftrl(x[held:], y[held:], len(languages))
    logits = np.array([(v[:, None] * weights[at]).sum(0) + bias for at, v in x[:held]]).reshape(held, len(languages))
    choices = np.geomspace(0.02, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(held), y[:held]] + 1e-12).mean() if held else 0.0 for t in choices]
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias, float(choices[int(np.argmin(loss))]) if held else 1.0)


def _predictions(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    m: LanguageModel = model.value
    for batch in batches:
        names, scores = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            if not m.languages or not any(map(str.isalpha, text)):
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total, n = np.zeros(len(m.languages)), 0
            for grams in _features(text):
                total += m.weights[grams].sum(0)
                n += len(grams)
            p = _softmax((total / n + m.bias) / m.temperature)
            names.append(m.languages[int(p.argmax())])
            scores.append(float(p.max()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row of ``docs`` (doc_id, text).

    Only the text is looked at, all of it.  Null text and text without any
    letter get ``und`` with score 0, and so does every text if the model knows
    no language.  Equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(partial(_predictions, model=shared), "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """The quarter of all documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Train on three quarters of ``docs`` (doc_id, text, lang) and predict all; ``held_out`` marks the fourth quarter."""
    model = train(docs.filter(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
