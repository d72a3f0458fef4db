"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the
product of its letters' vectors, each rotated by its place in the run, and a
text is the sum over its runs.  Languages are represented by the sums over
their labelled texts; a text gets the language whose vector has the largest
cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.llm.storage import small_batches

#: Length of the vectors.
DIMENSIONS = 512
#: What a text without letters, or a null text, is called.
UNDETERMINED = "und"
#: Letter runs that a worker keeps vectors for before it starts afresh.
REMEMBERED = 30_000
_BITS = np.uint64(21)  # a code point fits into 21 bits


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else 0 (a word boundary)."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), dtype=np.uint32, count=0x110000)


def letter_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Packed runs of three letters (a boundary counts as one letter) and their numbers."""
    codes = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")].astype(np.uint64)
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    if len(codes) < 3:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.unique((codes[:-2] << (_BITS + _BITS)) | (codes[1:-1] << _BITS) | codes[2:], return_counts=True)


class Profiles:
    """Vectors of letter runs, made when first met."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self.letters: dict[int, np.ndarray] = {}
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)  # in ascending order
        self.places = np.zeros(0, dtype=np.int64)  # of their vectors
        self.vectors = np.zeros((1024, self.dimensions), dtype=np.float32)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            signs = np.random.default_rng(code).integers(0, 2, self.dimensions)
            self.letters[code] = (2 * signs - 1).astype(np.float32)
        return self.letters[code]

    def bind(self, run: int) -> np.ndarray:
        mask = (1 << 21) - 1
        a, b, c = (self.letter((run >> s) & mask) for s in (42, 21, 0))
        return np.roll(a, 2) * np.roll(b, 1) * c

    def rows(self, runs: np.ndarray) -> np.ndarray:
        """Positions of the runs' vectors; ``runs`` are sorted."""
        at = np.searchsorted(self.keys, runs)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == runs[known]
        if not known.all():
            if len(self.keys) > REMEMBERED:
                self.clear()
                known[:] = False
            new = runs[~known]
            places = len(self.keys) + np.arange(len(new))
            while places[-1] >= len(self.vectors):
                self.vectors = np.concatenate([self.vectors, np.zeros_like(self.vectors)])
            for place, run in zip(places.tolist(), new.tolist()):
                self.vectors[place] = self.bind(run)
            before = np.searchsorted(self.keys, new)
            self.keys = np.insert(self.keys, before, new)
            self.places = np.insert(self.places, before, places)
            at = np.searchsorted(self.keys, runs)
        return self.places[at]

    def bundle(self, text: str | None) -> np.ndarray | None:
        """The text's vector at length 1, or null if it has no letter."""
        runs, counts = letter_runs(text or "")
        if not len(runs):
            return None
        rows = self.rows(runs)
        total = counts.astype(np.float32) @ self.vectors[rows]
        length = float(np.linalg.norm(total))
        return total / length if length else total


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Each language's vector: the sum over all its labelled texts, at length 1.

    Rows with a null text or language, or without a letter, teach nothing.
    Workers add up what they read, so a few rows a batch are shuffled.  The
    vectors (one per language) are the model that the driver keeps.
    """
    small_batches(labelled.sparkSession)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sums = Profiles(dimensions), {}
        for batch in batches:
            for t, name in zip(batch.column(0), batch.column(1).to_pylist()):
                if (vector := own.bundle(t.as_py())) is not None:
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        if sums:
            yield pa.record_batch({"lang": pa.array(list(sums), pa.string()),
                                   "vector": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})

    rows = (labelled.select(F.col(text), F.col(lang)).dropna()
            .mapInArrow(add_up, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))),
                                             lambda x: x["value"]).alias("vector")).collect())
    out = {r["lang"]: np.array(r["vector"]) for r in sorted(rows, key=lambda r: r["lang"])}
    return {name: v / (np.linalg.norm(v) or 1) for name, v in out.items()}


def has_letter(text: Column) -> Column:
    """Whether a text has a letter, as profiles count them; a null text has none."""
    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], pa.bool_())

    return found(text)


def predict_languages(docs: DataFrame, languages: dict[str, np.ndarray], text: str = "text",
                      to: str = "language", dimensions: int = DIMENSIONS) -> DataFrame:
    """Add struct column ``to`` with ``lang`` and ``score``, the cosine cut to 0 to 1.

    The whole text counts and nothing but the text.  Null texts, texts without
    a letter, and all texts if no language was learnt, are ``und`` with score 0.
    Of equal cosines the first language in alphabetical order wins.
    """
    small_batches(docs.sparkSession)
    names = sorted(languages)
    vectors = np.stack([languages[n] for n in names]) if names else np.zeros((0, dimensions))

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Profiles(dimensions)  # one a task, so that its memory is free again afterwards
        for texts in batches:
            langs, scores = [], []
            for t in texts:
                vector = own.bundle(t.as_py()) if names else None
                cosines = vectors @ vector if vector is not None else np.zeros(1)
                best = int(np.argmax(cosines))
                langs.append(names[best] if vector is not None else UNDETERMINED)
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    # Said to vary, so that Spark doesn't run it again for a filter on its result.
    return docs.withColumn(to, predict.asNondeterministic()(F.col(text)))
