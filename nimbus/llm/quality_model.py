"""A text-quality classifier: a support vector machine on Naive Bayes features.

A text is the set of its byte four-grams and of the words it says three times
running. Each feature is scaled by how much more often it occurs in good texts
than in bad ones (the log-count ratio), texts are brought to length one, and a
linear model with hinge loss is fitted by dual coordinate descent. A logistic
curve, fitted on examples the model has not seen, turns margins into scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.tables import use_small_batches
from nimbus.llm.texthash import text_slices, word_bounds, word_hashes

# Features are hashed to this many bits.
FEATURE_BITS = 18
# Labelled texts from which the model learns, at most; the fit is one task.
TRAINING_ROWS = 10_000
# Share of them that set the curve from margins to scores.
CALIBRATION_SHARE = 0.2
PASSES, PENALTY, SMOOTHING = 12, 1.0, 1.0


@dataclass(frozen=True)
class QualityModel:
    """``ratios`` scale the features, ``weights`` are the model's times the
    ratios; a score is ``1 / (1 + exp(-(slope * margin + shift)))``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, features: list[np.ndarray]) -> np.ndarray:
        margins = [self.bias + self.weights[f].sum() / max(np.sqrt((self.ratios[f] ** 2).sum()), 1e-9) for f in features]
        return 1 / (1 + np.exp(-np.clip(self.slope * np.array(margins) + self.shift, -40, 40)))


def text_features(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """``(first_row, features)``: the different features of each text."""
    bits, place = np.uint64(64 - FEATURE_BITS), np.zeros(1 << FEATURE_BITS, np.int64)
    spread = np.uint64(0x9E3779B97F4A7C15)
    for first, _, data, offsets in text_slices(texts):
        with np.errstate(over="ignore"):
            grams = np.zeros(len(data), np.uint64)
            for k in range(4):
                grams[:len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(8 * k)
            grams = np.maximum((grams * spread >> bits).astype(np.int64), 1)  # 0 stands for repeated words
            starts, ends, rows = word_bounds(data, offsets)
            words = word_hashes(data, starts, ends)
        thrice = np.zeros(len(words), bool)
        thrice[2:] = (words[2:] == words[1:-1]) & (words[1:-1] == words[:-2])
        features = []
        for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            found = grams[a:max(a, b - 3)]
            order = np.arange(len(found))
            place[found] = order
            different = found[place[found] == order]
            repeats = np.count_nonzero(thrice[rows[row] + 2:rows[row + 1]])
            features.append(np.append(different, 0) if 20 * repeats > rows[row + 1] - rows[row] else different)
        yield first, features


def log_count_ratios(features: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much more often each feature occurs in good texts, as a logarithm."""
    counts = np.full((2, 1 << FEATURE_BITS), SMOOTHING)
    for found, label in zip(features, good):
        counts[int(label), found] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def dual_coordinate_descent(rows: list[np.ndarray], ratios: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model over texts of length one.

    Both classes count equally in total, however rare one is.
    """
    order, signs = np.random.default_rng(11), np.where(good, 1.0, -1.0)
    limits = PENALTY * len(good) / (2 * np.maximum(1, np.where(good, good.sum(), (~good).sum())))
    scaled = [ratios[f] / max(np.sqrt((ratios[f] ** 2).sum()), 1e-9) for f in rows]
    sizes = [1.0 + x @ x for x in scaled]
    weights, bias, duals = np.zeros_like(ratios), 0.0, np.zeros(len(rows))
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ scaled[i] + bias) - 1
            moved = min(max(duals[i] - gradient / sizes[i], 0.0), limits[i])
            if moved != duals[i]:
                step = signs[i] * (moved - duals[i])
                weights[rows[i]] += step * scaled[i]
                bias += step
                duals[i] = moved
    return weights, bias


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that fit labels to margins, by Newton's method. Targets
    stay off 0 and 1, so the curve is finite even if the classes are apart."""
    high, low = (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2)
    wanted, x = np.where(good, high, low), np.column_stack([margins, np.ones(len(margins))])
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -40, 40)))
        slope = x.T * np.maximum(p * (1 - p), 1e-6) @ x + 1e-3 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(slope, x.T @ (wanted - p) - 1e-3 * (curve - [1.0, 0.0])), -5, 5)
    return float(max(curve[0], 0.0)), float(curve[1])


def fit(features: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit the model; without examples of both classes every score is the
    share of good ones, or one half without any example."""
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        flat = np.zeros(1 << FEATURE_BITS)
        return QualityModel(flat, flat, 0.0, 0.0, float(np.log(share / (1 - share))))
    held = np.random.default_rng(5).random(len(good)) < CALIBRATION_SHARE
    learn = ~held if good[~held].any() and not good[~held].all() and held.any() else np.ones(len(good), bool)
    chosen = [f for f, x in zip(features, learn) if x]
    ratios = log_count_ratios(chosen, good[learn])
    weights, bias = dual_coordinate_descent(chosen, ratios, good[learn])
    model = QualityModel(ratios, weights * ratios, bias, 1.0, 0.0)
    others = held if (~learn).any() else learn
    chance = model.score([f for f, x in zip(features, others) if x])
    return QualityModel(ratios, model.weights, bias, *logistic_curve(np.log(chance / (1 - chance)), good[others]))


def train_quality_model(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", most: int = TRAINING_ROWS) -> QualityModel:
    """Learn from the labelled documents for which ``usable``, a condition on
    ``labels``, holds: all of them, or ``most`` drawn by a hash of their id.

    Labels are 1 for good and 0 for bad; rows with a null id or label teach
    nothing, and neither do labels without a document.
    """
    drawn = (labels.where(usable & F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("boolean").alias("good"))
             .orderBy(F.xxhash64("id"), "id").limit(most))
    use_small_batches(docs.sparkSession)
    # The labels number ``most`` at the most, so they can go to every task.
    examples = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")

    def describe(batches):
        for batch in batches:
            for first, features in text_features(batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f.astype(np.int32).tobytes() for f in features], pa.binary()),
                     batch.column(1).slice(first, len(features)), batch.column(2).slice(first, len(features))],
                    ["features", "good", "draw"])

    def learn(batches):
        rows = [(draw, good, np.frombuffer(f, np.int32)) for b in batches for f, good, draw in zip(*[c.to_pylist() for c in b.columns])]
        rows.sort(key=lambda r: (r[0], len(r[2])))  # the same model whatever order tasks end in
        model = fit([r[2] for r in rows], np.array([r[1] for r in rows], bool))
        yield pa.RecordBatch.from_pydict({
            "ratios": [model.ratios.astype(np.float32).tobytes()], "weights": [model.weights.astype(np.float32).tobytes()],
            "bias": [model.bias], "slope": [model.slope], "shift": [model.shift]})

    described = (examples.select("text", "good", F.xxhash64("id").alias("draw"))
                 .mapInArrow(describe, "features binary, good boolean, draw bigint"))
    fitted = described.repartition(1).mapInArrow(
        learn, "ratios binary, weights binary, bias double, slope double, shift double").first()
    return QualityModel(np.frombuffer(fitted["ratios"], np.float32), np.frombuffer(fitted["weights"], np.float32),
                        fitted["bias"], fitted["slope"], fitted["shift"])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` for every row: 0 to 1, higher for better texts.

    Whole texts are scored and nothing else is read. A null or empty text has
    no features and gets the model's prior score; equal texts score alike.
    """
    def run(batches):
        for batch in batches:
            for first, features in text_features(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(features)), pa.array(model.score(features), pa.float64())],
                                                 ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col))


def keep_good_texts(docs: DataFrame, model: QualityModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *[model.score(features) for _, features in text_features(texts)]]))

    return docs.where(score(F.col(text_col)) >= least)
