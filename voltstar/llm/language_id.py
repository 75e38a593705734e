"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams (one to three characters, lower case).
Document frequencies come from all labelled rows. The weights are fitted on a bounded sample
of them with follow-the-regularised-leader updates, whose L1 part leaves most weights at zero
and whose L2 part keeps the rest small. A temperature fitted on rows set aside from the sample
then makes the scores honest probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltstar.llm.chunks import blocks, text_column

UNKNOWN = "und"
FEATURE_BITS = 15
N_FEATURES = 1 << FEATURE_BITS
SLICE_LETTERS = 1 << 20
"""Characters whose n-grams are counted at a time; only a very long text has more."""

_OTHERS = re.compile(r"[\W\d_]+")


def _hashed_ngrams(codes: np.ndarray) -> np.ndarray:
    """How often each feature occurs among the n-grams that start in the first ``SLICE_LETTERS`` characters."""
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + one[2:]
    hashed = np.concatenate([one[:SLICE_LETTERS], two[:SLICE_LETTERS] * np.uint32(0x27D4EB2F), three * np.uint32(0x165667B1)])
    return np.bincount(hashed >> np.uint32(32 - FEATURE_BITS), minlength=N_FEATURES)


def _ngram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its hashed n-grams and how often each occurs.

    Numbers and signs say nothing about the language and would drown a short text's words, so
    every run of them counts as one blank.
    """
    for text in texts.to_pylist():
        codes = np.frombuffer(f" {_OTHERS.sub(' ', text.lower()).strip()} ".encode("utf-32-le"), np.uint32)
        counts = reduce(np.add, (_hashed_ngrams(codes[at : at + SLICE_LETTERS + 2]) for at in range(0, len(codes), SLICE_LETTERS)))
        present = np.flatnonzero(counts)
        yield present, counts[present]


def _weights(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Damped term frequency times inverse document frequency, scaled to length 1."""
    x = (1 + np.log(counts)) * idf
    return x / max(np.sqrt(x @ x), 1e-12)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; texts without letters get ``und`` and 0."""
        names, scores = [], np.zeros(len(texts))
        for i, (text, (at, counts)) in enumerate(zip(texts.to_pylist(), _ngram_counts(texts))):
            if not self.languages or not any(map(str.isalpha, text)):
                names.append(UNKNOWN)
                continue
            p = _softmax(_weights(counts, self.idf[at]) @ self.weights[at] / self.temperature)
            best = int(p.argmax())
            names.append(self.languages[best])
            scores[i] = p[best]
        return names, scores


def _document_frequencies(rows: DataFrame) -> np.ndarray:
    """In how many texts each feature occurs, over all rows; every task sends one array."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for _, texts in blocks(text_column(batch.column(0))):
                for at, _ in _ngram_counts(texts):
                    seen[at] += 1
        present = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), pa.array(seen[present], pa.int64())], names=["feature", "n"])

    out = np.zeros(N_FEATURES)
    for feature, n in rows.select("text").mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n")).collect():  # N_FEATURES rows at most
        out[feature] = n
    return out


def _follow_the_leader(samples: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int, epochs: int, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Multinomial FTRL-proximal: per-coordinate rates, elastic-net penalty."""
    z, n = np.zeros((N_FEATURES, n_languages)), np.zeros((N_FEATURES, n_languages))

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(samples)):
            at, x, language = samples[i]
            zi, ni = z[at], n[at]
            w = leader(zi, ni)
            error = _softmax(x @ w)
            error[language] -= 1
            g = x[:, None] * error
            grown = ni + g * g
            z[at] = zi + g - (np.sqrt(grown) - np.sqrt(ni)) / alpha * w
            n[at] = grown
    return leader(z, n)


def _temperature(logits: np.ndarray, languages: np.ndarray) -> float:
    """The divisor of the logits that makes the given labels likeliest.

    Labels count as right in (n + 1) of (n + 2) cases, so that a model without errors on n rows
    doesn't claim certainty.
    """
    n, n_languages = logits.shape
    target = np.full(logits.shape, 1 / (n + 2) / max(n_languages - 1, 1))
    target[np.arange(n), languages] = (n + 1) / (n + 2)
    grid = np.geomspace(0.02, 20, 200)
    loss = [-(target * np.log(np.maximum(_softmax(logits / t), 1e-300))).sum() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train_language_model(labelled: DataFrame, max_rows: int = 10_000, epochs: int = 2, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows without either are left out.

    ``max_rows`` bounds the expected number of rows that the weights are fitted on, shared
    evenly between languages and chosen by a hash of the text; a tenth of them sets the
    temperature instead. Repeated rows count as often as they occur. Without any labelled row
    the model knows no language and answers ``und``.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros(N_FEATURES), np.zeros((N_FEATURES, 0)), 1.0)
    n_rows = sum(sizes.values())
    idf = np.log((1 + n_rows) / (1 + _document_frequencies(rows))) + 1
    share = {lang: min(1.0, max_rows / len(languages) / n) for lang, n in sizes.items()}
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    rate = F.create_map(*(F.lit(v) for pair in share.items() for v in pair))[F.col("lang")]
    sample = rows.withColumn("place", place).where(F.col("place") < rate * 1_000_000)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(text_column(batch.column(0))):
                found = list(_ngram_counts(texts))
                columns = [pa.array([f[i].astype(np.int32) for f in found], pa.list_(pa.int32())) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*columns, *(batch.column(i).slice(at, len(texts)) for i in (1, 2))], names=["features", "counts", "lang", "place"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = {lang: i for i, lang in enumerate(languages)}
        kept: tuple[list, list] = ([], [])
        for batch in batches:
            for i in range(len(batch)):
                at, counts = (batch.column(c)[i].values.to_numpy() for c in (0, 1))
                apart = batch.column(3)[i].as_py() % 10 == 0
                kept[apart].append((at, _weights(counts, idf[at]), code[batch.column(2)[i].as_py()]))
        learned = _follow_the_leader(kept[0] or kept[1], len(languages), epochs, alpha, beta, l1, l2)
        apart = kept[1] or kept[0]
        heat = _temperature(np.array([x @ learned[at] for at, x, _ in apart]), np.array([y for *_, y in apart])) if apart else 1.0
        yield pa.RecordBatch.from_arrays([pa.array([learned.astype("<f4").tobytes()]), pa.array([heat])], names=["weights", "temperature"])

    # The sample is bounded, so one task can fit it.
    fitted = sample.select("text", "lang", "place").mapInArrow(features, "features array<int>, counts array<int>, lang string, place long").repartition(1).mapInArrow(fit, "weights binary, temperature double").head()
    return LanguageModel(languages, idf, np.frombuffer(fitted["weights"], "<f4").reshape(N_FEATURES, len(languages)), fitted["temperature"])


def identify_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column_name: str = "text", carry: list[str] | None = None) -> DataFrame:
    """One row per input row, also where ids repeat: its id, ``lang_pred`` and ``score``, from the
    whole text alone, however long it is.

    Null texts and texts without a letter get ``und`` with score 0 (digits of any script,
    fractions and numerals are no letters); ties go to the first language in alphabetical order.
    Columns named in ``carry`` come back in a struct ``carried``, where no name can clash; others
    are left out. An empty table gives no rows.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    carried = F.struct(*(carry or [F.lit(None).cast("boolean").alias("nothing")])).alias("carried")
    rows = docs.select(id_column, text_column_name, carried)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(text_column(batch.column(1))):
                names, scores = model.predict(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(names, pa.string()), pa.array(scores), batch.column(2).slice(at, len(texts))], names=[id_column, "lang_pred", "score", "carried"])

    found = rows.mapInArrow(predict, StructType.fromDDL(f"`{id_column}` {id_type}, lang_pred string, score double").add(rows.schema["carried"]))
    return found if carry else found.drop("carried")
