"""Text quality by naive-Bayes support vectors over n-gram indicators.

The n-grams run over the shape of a text, not its words, so they work alike in
every language and for words never seen: each run of signs of one kind (small
letters, capitals, digits, spaces, stops, bars, symbols ...) is one item, and
four items in a row are an n-gram. Further indicators tell which share of the
text each kind has, how much of it repeats, and how long it is.

Each indicator is scaled by the log-count ratio of the two classes; a linear
model with hinge loss is then fitted by dual coordinate descent, and its margin
becomes a probability by a logistic curve.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.words import list_column, shingles_of, text_parts, words_of

#: Labelled rows that the linear model is fitted to, the first by a hash of their indicators.
#: The log-count ratios are taken over all labelled rows.
FIT_ROWS = 20_000

#: Kinds of signs; any other sign below 128 is a symbol, any byte from 128 a foreign letter.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", "!?", "|", "'\"()-", ";:", "/\\_@", "<>[]{}=")
SYMBOL, FOREIGN = len(KINDS), len(KINDS) + 1

_KIND = np.full(256, FOREIGN, dtype=np.uint8)
_KIND[:128] = SYMBOL
for _number, _signs in enumerate(KINDS):
    _KIND[list(_signs.encode())] = _number

GRAMS = 16**4
SHARE_STEPS, REPEATS, LENGTHS = 16, 3, 32
SIZE = GRAMS + (16 + REPEATS) * SHARE_STEPS + LENGTHS


def _step(share: np.ndarray) -> np.ndarray:
    """The half power of two that a share from 0 to 1 reaches, 0 for less than 1 in 180."""
    return np.clip(SHARE_STEPS - 1 + np.ceil(2 * np.log2(np.maximum(share, 1e-9))), 0, SHARE_STEPS - 1).astype(np.int64)


def indicators(texts: list[str | None]) -> list[np.ndarray]:
    """The indicators that each text has, in ascending order."""
    words = words_of(texts)
    shingles = np.diff(shingles_of(words)[1])
    counts = np.diff(words.offsets)
    same = [np.append(0, np.cumsum(np.append(np.zeros(lag, dtype=bool), words.hashes[lag:] == words.hashes[:-lag])[: len(words.hashes)])) for lag in (1, 2)]
    out = []
    for i, text in enumerate(texts):
        kinds = _KIND[np.frombuffer((text or "").encode(errors="surrogatepass"), dtype=np.uint8)]
        runs = kinds[np.append(True, kinds[1:] != kinds[:-1])[: len(kinds)]].astype(np.uint16)
        grams = runs[:-3] << 12 | runs[1:-2] << 8 | runs[2:-1] << 4 | runs[3:] if len(runs) > 3 else runs[:0]
        seen = np.zeros(GRAMS, dtype=bool)
        seen[grams] = True
        n, (first, last) = max(counts[i], 1), words.offsets[i : i + 2]
        shares = np.bincount(kinds, minlength=16) / max(len(kinds), 1)
        repeats = [(s[last] - s[first]) / n for s in same] + [1 - shingles[i] / max(counts[i] - 4, 1)]
        steps = _step(np.concatenate([shares, repeats])) + np.arange(16 + REPEATS) * SHARE_STEPS
        out.append(np.concatenate([np.flatnonzero(seen), GRAMS + steps, [SIZE - LENGTHS + int(counts[i]).bit_length() % LENGTHS]]).astype(np.int32))
    return out


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def text_indicators(column: pa.Array) -> pa.Array:
    """Indicators of a text column; a null text counts as empty."""
    parts, counts = [], []
    for _, _, texts in text_parts(column):
        found = indicators(texts)
        counts += map(len, found)
        parts.append(np.concatenate(found))
    return list_column(parts, counts)


@dataclass
class QualityModel:
    """A weight for each indicator, and the logistic curve over their sum."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, features: Column) -> Column:
        """Probability of label 1 for a column of indicators."""
        weights, slope, offset = self.weights.astype(np.float64), self.slope, self.offset

        # Spark runs it in one Python process with the indicators, as both take Arrow columns.
        @F.arrow_udf(T.DoubleType())
        def scored(rows: pa.Array) -> pa.Array:
            found = weights[rows.flatten().to_numpy()]
            ends = np.cumsum(pc.fill_null(rows.value_lengths(), 0).to_numpy()).tolist()
            margins = np.array([found[start:end].sum() for start, end in pairwise([0, *ends])], dtype=np.float64)
            return pa.array(1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30))))

        return scored(features)


def hinge_fit(rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray, cost: float = 0.1, turns: int = 20) -> np.ndarray:
    """Weights of the linear model over scaled indicators, by dual coordinate descent."""
    weights, dual = np.zeros(len(scale)), np.zeros(len(rows))
    values = [scale[x] for x in rows]
    norms = np.array([max(v @ v, 1e-9) for v in values])
    share = np.where(signs > 0, (signs > 0).mean(), (signs < 0).mean())
    most = cost * 0.5 / np.maximum(share, 1e-9)  # both classes weigh the same
    order = np.random.default_rng(0)
    for _ in range(turns):
        moved = 0.0
        for i in order.permutation(len(rows)).tolist():
            x, v, sign = rows[i], values[i], signs[i]
            new = min(max(dual[i] + (1 - sign * (weights[x] @ v)) / norms[i], 0.0), most[i])
            if step := new - dual[i]:
                weights[x] += step * sign * v
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3 * cost:
            break
    return weights * scale


def logistic_fit(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve that turns margins into probabilities, by Newton's method."""
    high, low = labels.sum(), len(labels) - labels.sum()
    goal = np.where(labels > 0, (high + 1) / (high + 2), 1 / (low + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    at = np.array([0.0, np.log((high + 1) / (low + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (goal - p))
        at += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit_quality(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Learn from ``labelled(features, label)``; rows without a label of 0 or 1 count for nothing.

    With one class only, every text scores the (smoothed) share of that class;
    without any labelled row, a half.
    """
    labelled = labelled.where("label IN (0, 1) AND features IS NOT NULL").select("features", F.col("label").cast("int").alias("label"))
    counts = labelled.select(F.explode("features").alias("feature"), "label").groupBy("feature")
    counts = counts.agg(F.sum("label").alias("high"), F.sum(1 - F.col("label")).alias("low")).toPandas()  # one row per indicator
    sample = labelled.orderBy(F.xxhash64("features"), "label").limit(fit_rows).toPandas()
    high, low = np.ones(SIZE), np.ones(SIZE)
    high[counts.feature] += counts.high.astype(float)
    low[counts.feature] += counts.low.astype(float)
    ratio = np.log(high / high.sum()) - np.log(low / low.sum())
    labels = sample.label.to_numpy(dtype=float)
    if not 0 < labels.sum() < len(labels):
        return QualityModel(np.zeros(SIZE), 0.0, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))))
    rows = [np.asarray(x) for x in sample.features]
    weights = hinge_fit(rows, ratio, 2 * labels - 1)
    return QualityModel(weights, *logistic_fit(np.array([weights[x].sum() for x in rows]), labels))
