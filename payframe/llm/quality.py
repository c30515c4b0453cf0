"""Quality grades by ordinal regression with cumulative links.

Graded ratings train one weight per hashed text feature, shared by all grades, and ordered
thresholds between the grades: the chance of more than grade j is
``sigmoid(score - threshold[j])``.  A text is kept if its chance of the highest grade is
large enough.

Features are the distinct words of a text and their beginnings, and how large a share of
its words repeats the word before, is in capitals or ends in a symbol.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payframe.llm.shingles import mix64, text_slices, words_of
from payframe.sources.tables import table_path

#: The best grade; the worst is 0.
TOP_GRADE = 2
#: Hashed features, and the most rated documents that the model is fitted on.
FEATURES, TRAINING_DOCS = 1 << 18, 8000
_BEGINNING = 5
_CERTAIN = -1e6
_SHARES = 10


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: (features, bounds), as for shingles."""
    words = words_of(texts)
    short = words.hashes(np.minimum(words.stops, words.starts + _BEGINNING))
    whole = words.hashes(words.stops)
    last, second = words.raw[words.stops - 1], words.raw[np.minimum(words.starts + 1, words.stops - 1)]
    letter = np.zeros(256, dtype=bool)
    letter[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), *map(ord, ".,;:?)\"'")]] = True
    repeated = np.zeros(len(whole), dtype=bool)
    repeated[1:] = whole[1:] == whole[:-1]
    traits = np.column_stack([repeated, (second >= 65) & (second <= 90), ~letter[last]])
    sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(traits, axis=0)])
    features, bounds = [], np.zeros(len(texts) + 1, dtype=np.int64)
    hashed = [(mix64(h + np.uint64(i)) % np.uint64(FEATURES)).astype(np.int32) for i, h in enumerate((whole, short))]
    for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        share = (sums[b] - sums[a]) * _SHARES // max(1, b - a) + np.arange(3) * (_SHARES + 1)
        found = np.unique(np.concatenate([hashed[0][a:b], hashed[1][a:b]]))
        features += [FEATURES + share.astype(np.int32), found]
        bounds[i + 1] = bounds[i] + 3 + len(found)
    return np.concatenate([np.empty(0, np.int32), *features]), bounds


class OrdinalModel:
    """Shared feature weights and ordered thresholds."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray) -> None:
        self.weights, self.thresholds = weights, thresholds

    def above(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Chance of more than grade 0, 1, ... for each text."""
        totals = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        score = totals[bounds[1:]] - totals[bounds[:-1]]
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def fit_ordinal(features: np.ndarray, bounds: np.ndarray, grades: np.ndarray, top: int = TOP_GRADE) -> OrdinalModel:
    """Fit by adaptive gradient steps, first to find the features that matter, then their weights.

    The first part pulls weights without evidence to zero; the second keeps the rest.
    Features of fewer than one text in 500 carry no weight, as they say little of new texts.

    Nothing can be learned about a step between grades that has ratings on one side only.
    Texts take such a step with the chance of the step below it, and the lowest with certainty.
    """
    width = FEATURES + 3 * (_SHARES + 1)
    steps_known = [step for step in range(top) if 0 < np.count_nonzero(grades > step) < len(grades)]
    levels = len(steps_known)
    if not levels:
        return OrdinalModel(np.zeros(width), np.full(top, _CERTAIN))
    reached = grades[:, None] > np.array(steps_known)[None, :]
    share = np.clip(reached.mean(axis=0), 0.01, 0.99)
    model = OrdinalModel(np.zeros(width), np.log(1 - share) - np.log(share))
    useful = np.bincount(features, minlength=width) * 500 >= max(1, len(grades))
    for steps, sparsity in ((80, 1e-3), (400, 2e-5)):
        kept = useful[features]
        owner = np.repeat(np.arange(len(grades)), np.diff(bounds))[kept]
        features, bounds = features[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]
        seen, seen_levels = np.full(width, 1e-3), np.full(levels, 1e-3)
        for done in range(steps):
            rate = 0.6 * (1 - done / steps)
            miss = (model.above(features, bounds) - reached) / len(grades)
            slope = np.bincount(features, weights=miss.sum(axis=1)[owner], minlength=width)
            seen += slope**2
            step = rate / np.sqrt(seen)
            moved = model.weights - step * slope
            model.weights = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
            slope = -miss.sum(axis=0)
            seen_levels += slope**2
            model.thresholds = np.sort(model.thresholds - rate * slope / np.sqrt(seen_levels))
        useful = model.weights != 0
    below = np.searchsorted(steps_known, np.arange(top), side="right")
    model.thresholds = np.concatenate([[_CERTAIN], model.thresholds])[below]
    return model


def train_quality(
    docs: DataFrame, ratings: DataFrame, most: int = TRAINING_DOCS, top: int = TOP_GRADE
) -> OrdinalModel:
    """Fit a model on rated documents.

    ``ratings`` has ``doc_id`` and ``grade`` (0 is worst, ``top`` best).  Without ratings, or
    with a single grade, the model gives every document the best grade.  Without the best
    grade, it gives the chance of the best one rated.  At most ``most`` of them, chosen
    by a hash of the doc_id, are joined with ``docs`` and fitted here.
    """
    chosen = ratings.select("doc_id", "grade").where("doc_id is not null and grade is not null").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "grade").limit(most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column("text")):
                features, bounds = text_features(texts)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(features))
                grades = batch.column("grade").slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([grades, lists], ["grade", "features"])
                start += len(texts)

    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
    rows = rated.mapInArrow(run, "grade int, features array<int>").toArrow()
    lists = rows.column("features").combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
    return fit_ordinal(lists.flatten().to_numpy(), bounds, rows.column("grade").to_numpy(), top)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, least: float = 0.7, carry: Sequence[str] = ()
) -> DataFrame:
    """Grade every row of ``docs`` (``doc_id``, ``text``): doc_id, expected_grade, p_top, kept.

    ``p_top`` is the chance of the highest grade; ``kept`` says if it is ``least`` or more.
    Null and empty texts have only the features of a text without words.  Rows may repeat.
    Other columns are not read, but for those to ``carry`` along.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = OrdinalModel(*sent.value)
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column("text")):
                above = ready.above(*text_features(texts))
                part = batch.slice(start, len(texts))
                columns = [above.sum(axis=1), above[:, -1], above[:, -1] >= least]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, columns), *(part.column(c) for c in carry)],
                    ["doc_id", "expected_grade", "p_top", "kept", *carry],
                )
                start += len(texts)

    schema = StructType.fromDDL("doc_id bigint, expected_grade double, p_top double, kept boolean")
    schema = StructType([*schema.fields, *(docs.schema[c] for c in carry)])
    return docs.select(*dict.fromkeys(["doc_id", "text", *carry])).mapInArrow(run, schema)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from two labels: a point for good quality and a point for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the rated documents and grade all documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return grade_documents(docs, train_quality(docs, label_grades(labels)))
