"""Tell the language of a text with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into one
vector by multiplying their vectors, each rotated by its place. A text is the sum of its
letter triples, a language the sum of its texts, scaled to one length each so that long
texts do not outweigh others. A text belongs to the language whose prototype has the
largest cosine with it. What all languages have in common is taken off the prototypes first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.llm.bytehash import U64, mix
from starfold.session import ship_package

DIMENSIONS = 1024
#: Texts bound at once; a long text forms a group of its own.
GROUP_CHARS, GROUP_TEXTS = 200_000, 1000
#: Letter triples bound at once, so that memory does not grow with a text's variety.
BLOCK = 4096
PREDICTION = "lang_pred string, score double"


def _letters(text: str) -> np.ndarray:
    """Code points of a text in lower case; every run of other characters is one 0."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    highest = int(points.max(initial=0)) + 1
    is_letter = np.zeros(highest, bool)
    used = np.flatnonzero(np.bincount(points, minlength=highest))
    is_letter[used] = [chr(p).isalpha() for p in used]
    points = np.where(is_letter[points], points, 0) if len(points) else points
    return points[np.append(True, (points[1:] != 0) | (points[:-1] != 0))] if len(points) else points


def _letter_vectors(points: np.ndarray) -> np.ndarray:
    """The fixed random vector of each code point."""
    lanes = np.arange(DIMENSIONS // 64, dtype=U64)
    bits = mix((points.astype(U64)[:, None] + U64(1)) * U64(0x9E3779B97F4A7C15) + lanes * U64(0xC2B2AE3D27D4EB4F))
    return np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8) * np.int8(2) - np.int8(1)


def profiles(texts: list[str]) -> np.ndarray:
    """One vector per text, of length 1; all zeros for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) <= GROUP_CHARS and end - start < GROUP_TEXTS):
            size += len(texts[end])
            end += 1
        out[start:end] = _bundle([_letters(t) for t in texts[start:end]])
        start = end
    return out


def _bundle(texts: list[np.ndarray]) -> np.ndarray:
    edge = np.zeros(1, np.uint32)
    padded = [np.concatenate([edge, t, edge]) for t in texts]
    joined = np.concatenate(padded)
    alphabet, codes = np.unique(joined, return_inverse=True)
    n = len(alphabet)
    triples = (codes[:-2] * n + codes[1:-1]) * n + codes[2:]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in padded])
    inside = (owner[:-2] == owner[2:]) & (joined[1:-1] != 0)
    triples, owner = triples[inside], owner[:-2][inside]
    known, column = np.unique(triples, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    letters = _letter_vectors(alphabet)
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first in range(0, len(known), BLOCK):
        block = known[first:first + BLOCK]
        here = slice(*np.searchsorted(column, [first, first + len(block)]))
        counts = np.bincount(owner[here] * len(block) + column[here] - first, minlength=len(texts) * len(block)).reshape(len(texts), -1)
        bound = np.roll(letters[block // (n * n)], 2, axis=1) * np.roll(letters[block // n % n], 1, axis=1) * letters[block % n]
        total += counts.astype(np.float32) @ bound.astype(np.float32)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def learn(examples: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """A prototype per language from all examples with a text and a language.

    Tasks send one sum per language; only these few vectors are added up and collected.
    """
    ship_package(examples.sparkSession)

    def add(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            vectors = profiles(batch["text"].to_pylist())
            for lang in set(langs.tolist()):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)],
                                             names=["lang", "at", "value"])

    sums = (examples.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
            .mapInArrow(add, "lang string, at int, value double").groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("vector")).collect())
    return {r.lang: np.array([v.value for v in r.vector]) for r in sums}


def predictor(prototypes: dict[str, np.ndarray]):
    """A column function from text to ``lang_pred`` and ``score``, the cosine (0 at least).

    A null text or one without letters gives ``und`` and 0, as does a table nothing was learned from.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] / max(np.linalg.norm(prototypes[n]), 1e-9) for n in names]).reshape(len(names), DIMENSIONS)
    shared = matrix.mean(axis=0) if len(names) > 1 else np.zeros(DIMENSIONS)
    apart = matrix - shared
    apart = (apart / np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def predict(batches):
        for batch in batches:
            vectors = profiles([t or "" for t in batch["text"].to_pylist()])
            known = vectors.any(axis=1) & (len(names) > 0)
            cosines = vectors @ apart.T if names else np.zeros((len(vectors), 1))
            best = cosines.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in batch.schema.names if c != "text"],
                 pa.array([names[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64))],
                names=[*[c for c in batch.schema.names if c != "text"], "lang_pred", "score"])
    return predict


def held_out(id_col: str = "doc_id") -> Column:
    """The third of all documents that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Each document's ``lang_pred`` and ``score``, learned from the labelled documents not held out.

    One row per input row comes back; columns other than doc_id, text and lang are ignored.
    """
    prototypes = learn(docs.where(~held_out()).select("text", "lang"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", held_out().alias("held_out"), "text")
            .mapInArrow(predictor(prototypes), f"doc_id {kind}, held_out boolean, {PREDICTION}"))
