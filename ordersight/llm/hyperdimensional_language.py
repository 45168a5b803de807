"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram binds its letters' vectors, each
shifted by its place, by multiplying them; a text bundles its n-grams by adding them up. The
bundled texts of a language make its prototype, and a text gets the language whose prototype
has the largest cosine with it. Other characters only mark word borders.

A text without letters, and any text when nothing was learned, has the language ``und`` and
the score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
NGRAM = 3
# Letters with equal code points modulo this number share a vector.
LETTERS = 4096
UNKNOWN = "und"


@cache
def letter_vectors() -> list[np.ndarray]:
    """The letters' vectors for each place of an n-gram; letter 0 is the word border."""
    signs = np.random.default_rng(7).integers(0, 2, (LETTERS, DIMENSIONS), np.int8) * 2 - 1
    return [np.ascontiguousarray(np.roll(signs, place, axis=1)) for place in range(NGRAM)]


@cache
def letter_numbers() -> np.ndarray:
    """Each code point's letter number; 0 for what is no letter."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    return np.where(letters, points % (LETTERS - 1) + 1, 0).astype(np.int64)


def text_vector(text: str) -> np.ndarray | None:
    """The unit vector of a text, None if it has no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    numbers = np.concatenate([[0], letter_numbers()[points], [0]])
    numbers = numbers[np.r_[True, (numbers[1:] != 0) | (numbers[:-1] != 0)]]
    if len(numbers) < NGRAM:
        return None
    codes = sum(
        numbers[i : len(numbers) - NGRAM + 1 + i] * LETTERS ** (NGRAM - 1 - i) for i in range(NGRAM)
    )
    codes, counts = np.unique(codes, return_counts=True)
    vector = np.zeros(DIMENSIONS, np.float32)
    for start in range(0, len(codes), 4096):
        part = codes[start : start + 4096]
        bound = 1
        for place, vectors in enumerate(letter_vectors()):
            bound = bound * vectors[part // LETTERS ** (NGRAM - 1 - place) % LETTERS]
        vector += counts[start : start + 4096].astype(np.float32) @ bound.astype(np.float32)
    length = float(np.linalg.norm(vector))
    return vector / length if length else None


def learn_prototypes(docs: DataFrame, text: str, language: str) -> dict[str, np.ndarray]:
    """Each language's prototype, from all rows with a text and a language.

    Partitions add up their own texts; Spark adds up the partitions. The driver gets one
    vector per language.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch.column(0), batch.column(1)):
                if (vector := text_vector(value.as_py())) is not None:
                    sums[name.as_py()] = sums.get(name.as_py(), 0) + vector.astype(np.float64)
        yield pa.record_batch(
            [pa.array(sums, pa.string()), pa.array(sums.values(), pa.list_(pa.float64()))],
            ["name", "vector"],
        )

    rows = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sums = rows.select(language, text).mapInArrow(bundle, "name string, vector array<double>")
    sums = sums.select("name", F.posexplode("vector").alias("place", "value"))
    prototypes: dict[str, np.ndarray] = {}
    for row in sums.groupBy("name", "place").agg(F.sum("value").alias("value")).collect():
        prototypes.setdefault(row.name, np.zeros(DIMENSIONS))[row.place] = row.value
    return {name: v / (np.linalg.norm(v) or 1.0) for name, v in sorted(prototypes.items())}


def identify(text: str | Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct column ``language, score`` for a text column; the score is the cosine."""
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(-1, DIMENSIONS)

    @F.arrow_udf("struct<language:string,score:double>")
    def identified(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for value in texts:
            vector = text_vector(value.as_py()) if names else None
            cosines = matrix @ vector if vector is not None else None
            best = int(cosines.argmax()) if cosines is not None else None
            languages.append(UNKNOWN if best is None else names[best])
            scores.append(0.0 if best is None else min(1.0, max(0.0, float(cosines[best]))))
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["language", "score"]
        )

    return identified(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
