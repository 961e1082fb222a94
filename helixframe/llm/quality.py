"""Quality classifier by co-training on two views of a document.

One logistic classifier sees a text's content (its byte frequencies and how it
repeats words), the other its metadata (source, language, length). Every source
and language has weights of its own: from the labels of its documents, and from what
the first classifier makes of the texts of all its unlabelled documents. In every
round each of them labels all unlabelled documents that it is confident of, and
the other learns from those, by sums that tasks add up over the whole corpus. Labelled documents that took no part in training calibrate
both, and the calibrated views are combined into the score of every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixframe.llm.storage import binary_values, row_slices, stored

#: Documents with a label that the classifiers learn from at most; those without one all take part.
SAMPLE = 8_000
ROUNDS = 3
#: Passes over the unlabelled documents in a round.
STEPS = 2
#: Calibrated certainty from which a view's label counts for the other view.
CONFIDENT = 0.98
#: A document stays from this score on.
THRESHOLD = 0.5
TEXT_FEATURES = 256 + 4
#: Average documents that are added to those of each source and language, so that a few say little.
PRIOR = 4.0
#: What labels and texts say of a document's source and language.
VALUE_WEIGHTS = ("source_labels", "source_texts", "lang_labels", "lang_texts")


def text_features(text: bytes) -> np.ndarray:
    """Square roots of byte shares, then share of distinct words, of words equal to the one before, word length and emptiness."""
    found = np.zeros(TEXT_FEATURES, np.float32)
    if not text:
        found[-1] = 1
        return found
    found[:256] = np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text))
    words = text.split()
    if words:
        found[256] = len(set(words)) / len(words) ** 0.9
        found[257] = sum(map(bytes.__eq__, words, words[1:])) / len(words)
        found[258] = np.log1p(len(text) / len(words))
    return found


def metadata_features(n_chars: int | None, *value_weights: float) -> np.ndarray:
    """The weights of the source and the language, and powers of the length's logarithm."""
    size = np.log1p(max(0, n_chars or 0)) / 10
    return np.array([*value_weights, size, size**2, n_chars is None], np.float32)


class Logistic(NamedTuple):
    """Weights over standardised features; the last one is the constant."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def standardised(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([(x - self.mean) / self.scale, np.ones((len(x), 1))]).astype(np.float64)

    def step(self, curve: np.ndarray, slope: np.ndarray, penalty: float = 1.0) -> Logistic:
        """One step of Newton's method."""
        ridge = np.append(np.full(len(self.weights) - 1, penalty), 1e-3)
        return self._replace(weights=self.weights - np.linalg.solve(curve + np.diag(ridge), slope + ridge * self.weights))

    def logit(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]


def newton_terms(z: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Curvature and slope of the logistic loss; both add up over documents."""
    p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
    return (z * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ z, z.T @ (p - y)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> Logistic:
    """Penalised logistic regression by Newton's method."""
    found = Logistic(x.mean(0), x.std(0) + 1e-3, np.zeros(x.shape[1] + 1))
    z = found.standardised(x)
    for _ in range(steps):
        found = found.step(*newton_terms(z, y, found.weights), penalty)
    return found


class CoTrained(NamedTuple):
    """Both views, each with its calibration, and their combination."""

    views: tuple[Logistic, Logistic]
    calibrations: tuple[Logistic, Logistic]
    combined: Logistic

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Probabilities of good quality by text, by metadata and by both, a column each."""
        logits = calibrated(self.views, self.calibrations, (text, metadata))
        return 1 / (1 + np.exp(-np.clip(np.column_stack([logits, self.combined.logit(logits)]), -30, 30)))


def calibrated(views, calibrations, features) -> np.ndarray:
    return np.column_stack([c.logit(np.clip(v.logit(x), -20, 20)[:, None]) for v, c, x in zip(views, calibrations, features)])


def calibrating(y: np.ndarray) -> np.ndarray:
    """Every third labelled document only calibrates."""
    return np.arange(len(y)) % 3 == 0


def sum_over_pool(pool: DataFrame, teachers: CoTrained, learners: tuple[Logistic, Logistic]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """For either learner: how many documents the other view is sure of, and their Newton terms by its labels.

    Tasks return one row of sums each, which are added up again before a few rows come to the driver.
    """
    sizes = [len(view.weights) for view in learners]
    size = sum(1 + n * n + n for n in sizes)

    def terms(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for part in row_slices(rows, 4096):
            views = [np.frombuffer(b"".join(part.column(name).to_pylist()), np.float32).reshape(part.num_rows, -1) for name in ("text", "metadata")]
            sure = 1 / (1 + np.exp(-np.clip(calibrated(teachers.views, teachers.calibrations, views), -30, 30)))
            found = []
            for learner, x, p in zip(learners, views, sure.T[::-1]):
                clear = (p >= CONFIDENT) | (p <= 1 - CONFIDENT)
                curve, slope = newton_terms(learner.standardised(x[clear]), (p[clear] > 0.5).astype(float), learner.weights)
                found += [[clear.sum()], curve.ravel(), slope]
            total += np.concatenate(found)
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    def add(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in rows:
            for raw in batch.column(0).to_pylist():
                total += np.frombuffer(raw)
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    parts = pool.select("text", "metadata").mapInArrow(terms, "sums binary").repartition(8).mapInArrow(add, "sums binary").collect()
    total = sum((np.frombuffer(part.sums) for part in parts), np.zeros(size))
    found, at = [], 0
    for n in sizes:
        found.append((total[at], total[at + 1 : at + 1 + n * n].reshape(n, n), total[at + 1 + n * n : at + 1 + n * n + n]))
        at += 1 + n * n + n
    return found


def co_train(labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray, pool: DataFrame, rounds: int = ROUNDS) -> CoTrained:
    """Fit both views on labels of both kinds.

    Labels that a view gives weigh no more together than the true ones do.
    """
    held = calibrating(y)

    def with_calibration(views: tuple[Logistic, ...]) -> CoTrained:
        calibrations = tuple(fit_logistic(np.clip(v.logit(x[held]), -20, 20)[:, None], y[held]) for v, x in zip(views, labelled))
        return CoTrained(views, calibrations, fit_logistic(calibrated(views, calibrations, [x[held] for x in labelled]), y[held]))

    now = with_calibration(tuple(fit_logistic(x[~held], y[~held]) for x in labelled))
    for _ in range(rounds):
        views = now.views
        for _ in range(STEPS):
            learnt = []
            for view, x, (count, curve, slope) in zip(views, labelled, sum_over_pool(pool, now, views)):
                share = min(1.0, (~held).sum() / max(count, 1.0))
                own = newton_terms(view.standardised(x[~held]), y[~held], view.weights)
                learnt.append(view.step(own[0] + share * curve, own[1] + share * slope))
            views = tuple(learnt)
        now = with_calibration(views)
    return now


class Quality(NamedTuple):
    """The classifier, and the weights of every source and language that it reads."""

    classifier: CoTrained
    values: DataFrame


def _columns(docs: DataFrame, id_col: str) -> DataFrame:
    """The columns that the views read; absent ones count as null, and a null source or language as empty."""
    others = {"text": "string", "source": "string", "lang": "string", "n_chars": "long"}
    found = docs.select(F.col(id_col).alias("id"), *((F.col(c) if c in docs.columns else F.lit(None)).cast(kind).alias(c) for c, kind in others.items()))
    return found.fillna("", ["source", "lang"])


def _text_features(part: pa.RecordBatch) -> np.ndarray:
    return np.array([text_features(t) for t in binary_values(part.column("text"))])


def _stored_features(part: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(part.column("text").to_pylist()), np.float32).reshape(-1, TEXT_FEATURES)


def _half() -> Column:
    """Labelled documents of one half take weights from the labels of the other, never from their own."""
    return F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2))


def value_weights(featured: DataFrame, known: DataFrame, view: Logistic, calibration: Logistic) -> DataFrame:
    """``(name, value, labels, labels_0, labels_1, texts)`` of every source and language.

    Weights are log odds of good quality against those of all documents: by all
    labels, by those that documents of either half may use, and by the text view's
    probabilities of all unlabelled documents.
    """
    def judge(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(rows):
            logit = calibration.logit(np.clip(view.logit(_stored_features(part)), -20, 20)[:, None])
            good = pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "source", "lang")), good], names=["id", "source", "lang", "good"])

    kind = featured.schema["id"].dataType.simpleString()
    judged = featured.mapInArrow(judge, f"id {kind}, source string, lang string, good double").join(known, "id", "left")
    pairs = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in ("source", "lang")))).alias("x")
    label = F.col("label")
    groups = {"0": (label, label.isNotNull() & (F.col("half") == 1)), "1": (label, label.isNotNull() & (F.col("half") == 0)), "texts": (F.col("good"), label.isNull())}
    sums = [F.sum(F.when(chosen, amount).otherwise(0.0)).alias(f"{side}_{group}") for group, (good, chosen) in groups.items() for side, amount in (("good", good), ("bad", 1 - good))]
    counts = stored(judged.select("label", "good", _half().alias("half"), pairs).groupBy("x.name", "x.value").agg(*sums), "quality-counts")
    total = counts.filter("name = 'lang'").agg(*(F.sum(c).alias(c) for c in counts.columns[2:])).first()

    def odds(*groups: str) -> Column:
        all_good, all_bad = (sum(total[f"{side}_{group}"] or 0.0 for group in groups) + 1 for side in ("good", "bad"))
        share = all_good / (all_good + all_bad)
        good, bad = (sum((F.col(f"{side}_{group}") for group in groups), F.lit(PRIOR * part)) for side, part in (("good", share), ("bad", 1 - share)))
        return F.log(good / bad) - float(np.log(all_good / all_bad))

    return counts.select("name", "value", odds("0", "1").alias("labels"), odds("0").alias("labels_0"), odds("1").alias("labels_1"), odds("texts").alias("texts"))


def _with_weights(rows: DataFrame, values: DataFrame, labels: Column) -> DataFrame:
    """``rows`` with the ``VALUE_WEIGHTS`` of their source and language; unknown ones weigh nothing."""
    for name in ("source", "lang"):
        own = values.filter(F.col("name") == name).select(F.col("value").alias(name), "labels", "labels_0", "labels_1", "texts")
        weights = [F.coalesce(found, F.lit(0.0)).alias(f"{name}_{kind}") for kind, found in (("labels", labels), ("texts", F.col("texts")))]
        rows = rows.join(own, name, "left").select(*rows.columns, *weights)
    return rows


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", sample: int = SAMPLE) -> Quality | None:
    """Co-train on at most ``sample`` labelled documents, taken by the hash of their ids, and all unlabelled ones.

    Labels are 1 for good and 0 for bad; null ones do not count. The weights of sources and
    languages come from all documents and labels. Only the features of the sampled
    labelled documents come to the driver. None unless there are several labels of either kind.
    """
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
    names = ["id", "source", "lang", "n_chars", "text"]

    def features(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(rows):
            text = pa.array([row.tobytes() for row in _text_features(part)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names[:-1]), text], names=names)

    columns = _columns(docs, id_col)
    kind = columns.schema["id"].dataType.simpleString()
    featured = stored(columns.mapInArrow(features, f"id {kind}, source string, lang string, n_chars long, text binary"), "quality-features")
    chosen = featured.select("id").join(known, "id").orderBy(F.xxhash64("id"), "id").limit(sample)
    sampled = stored(featured.join(F.broadcast(chosen), "id"), "quality-sample")

    def fetched(rows: DataFrame) -> tuple[list, np.ndarray, np.ndarray]:
        found = sorted(rows.collect(), key=lambda row: (zlib.crc32(str(row.id).encode()), str(row.id)))
        text = np.frombuffer(b"".join(row.text for row in found), np.float32).reshape(len(found), TEXT_FEATURES)
        return found, text, np.array([row.label for row in found], float)

    _, text, y = fetched(sampled)
    held = calibrating(y)
    if min(len(set(y[held])), len(set(y[~held]))) < 2:
        return None
    view = fit_logistic(text[~held], y[~held])
    values = stored(value_weights(featured, known, view, fit_logistic(np.clip(view.logit(text[held]), -20, 20)[:, None], y[held])), "quality-weights")
    rows, text, y = fetched(_with_weights(sampled, values, F.when(_half() == 0, F.col("labels_0")).otherwise(F.col("labels_1"))))
    metadata = np.array([metadata_features(row.n_chars, *(row[c] for c in VALUE_WEIGHTS)) for row in rows])

    def both_views(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(rows):
            found = [metadata_features(*row).tobytes() for row in zip(*(part.column(c).to_pylist() for c in ("n_chars", *VALUE_WEIGHTS)))]
            yield pa.RecordBatch.from_arrays([part.column("text"), pa.array(found, pa.binary())], names=["text", "metadata"])

    unlabelled = _with_weights(featured.join(known.select("id"), "id", "left_anti"), values, F.col("labels"))
    pool = stored(unlabelled.mapInArrow(both_views, "text binary, metadata binary"), "quality-pool")
    return Quality(co_train((text, metadata), y, pool), values)


def score_quality(docs: DataFrame, model: Quality | None, id_col: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """``(id, text_score, metadata_score, quality, kept)`` of every row.

    Null texts, sources and languages count as empty, and a null length is a value of its own.
    Without a model the scores are null and every document is kept.
    """
    columns = _columns(docs, id_col)
    if model is None:
        empty = F.lit(None).cast("double")
        return columns.select(F.col("id").alias(id_col), empty.alias("text_score"), empty.alias("metadata_score"), empty.alias("quality"), F.lit(True).alias("kept"))
    classifier = model.classifier

    def score(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(rows):
            metadata = np.array([metadata_features(*row) for row in zip(*(part.column(c).to_pylist() for c in ("n_chars", *VALUE_WEIGHTS)))])
            found = classifier.scores(_text_features(part), metadata)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(found[:, i]) for i in range(3)), pa.array(found[:, 2] >= threshold)], names=["id", "text_score", "metadata_score", "quality", "kept"]
            )

    kind = columns.schema["id"].dataType.simpleString()
    return _with_weights(columns, model.values, F.col("labels")).mapInArrow(score, f"id {kind}, text_score double, metadata_score double, quality double, kept boolean").withColumnRenamed("id", id_col)


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that the classifier, fitted on their labels, does not reject; all columns stay."""
    rejected = score_quality(docs, fit_quality(docs, labels, id_col), id_col).filter(~F.col("kept")).select(id_col)
    return docs.join(rejected, id_col, "left_anti").select(docs.columns)
