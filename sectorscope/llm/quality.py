"""Document quality scores by kernel ridge regression on random Fourier features.

Each text is summed up by a few statistics.  Random cosine features of them
approximate a Gaussian kernel; partitions add up the normal equations, whose
size does not depend on the corpus; and an isotonic fit on labelled rows that
the regression has not seen turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "log_bytes", "letters", "capitals", "digits", "blanks", "line_ends", "signs", "sign_variety", "byte_entropy",
    "log_words", "word_length", "distinct_words", "words_with_signs", "line_length", "distinct_lines",
)
FEATURES = 256
BINS = 1000


def statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a whole text; all shares are 0 for a null or empty one."""
    raw = (text or "").encode()
    n = max(1, len(raw))
    count = np.zeros(256, np.int64)
    for at in range(0, len(raw), 1 << 20):
        count += np.bincount(np.frombuffer(raw[at : at + (1 << 20)], np.uint8), minlength=256)
    share = count / n
    signs = np.r_[33:48, 58:65, 91:97, 123:127]
    some = share[share > 0]
    words, lines = raw.split(), raw.split(b"\n")
    distinct = set(words)
    marked = sum(not (w[-1:].isalpha() or w[-1] > 127 or w[-1] in b".,") for w in distinct)
    return [
        np.log1p(len(raw)), share[65:91].sum() + share[97:123].sum() + share[128:].sum(), share[65:91].sum(), share[48:58].sum(),
        share[32], share[10], share[signs].sum(), (count[signs] > 0).mean(), float(-(some * np.log2(some)).sum()),
        np.log1p(len(words)), len(raw) / max(1, len(words)), len(distinct) / max(1, len(words)), marked / max(1, len(distinct)),
        np.log1p(len(raw) / len(lines)), len(set(lines)) / len(lines),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats array<double>) for every row."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    return docs.select("doc_id", of("text").alias("stats"))


@dataclass
class QualityModel:
    """Standardisation, random frequencies, ridge weights and the calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosine features and a constant, one row each."""
        z = np.clip((stats - self.mean) / self.scale, -6, 6)
        cosines = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([cosines, np.ones(len(z))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, 0, 1)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), *self.steps)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squares (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            blocks[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def train(rows: DataFrame, ridge: float = 1e-3, seed: int = 11) -> QualityModel | None:
    """Fit on every row of (stats, label, calibrate boolean), label 0 or 1; None without rows to fit.

    Rows marked ``calibrate`` set the calibration, the others the regression.
    Rows with a null label are ignored.
    """
    rows = rows.where("label IS NOT NULL")
    spread = rows.where("NOT calibrate").agg(
        F.count("*"), *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))]
    ).first()
    if not spread[0]:
        return None
    mean, scale = np.array(spread[1:], float).reshape(2, -1)
    rng = np.random.default_rng(seed)
    frequencies = rng.standard_normal((len(mean), FEATURES)) / np.sqrt(len(mean) / 2)
    model = QualityModel(mean, np.maximum(scale, 1e-6), frequencies, rng.uniform(0, 2 * np.pi, FEATURES))

    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for frame in frames:
            for at in range(0, len(frame), 4096):
                z = model.features(np.stack(frame["stats"].iloc[at : at + 4096]))
                total += z.T @ np.column_stack([z, frame["label"].iloc[at : at + 4096]])
        if total.any():
            yield pd.DataFrame({"line": np.arange(len(total)), "sums": [x.tobytes() for x in total]})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": frame["line"].iloc[:1], "sums": [sum(map(np.frombuffer, frame["sums"])).tobytes()]})

    kind = "line int, sums binary"
    sums = rows.where("NOT calibrate").select("stats", "label").mapInPandas(moments, kind).groupBy("line").applyInPandas(add, kind)
    total = np.stack([np.frombuffer(r["sums"]) for r in sums.orderBy("line").collect()])
    gram, right = total[:, :-1], total[:, -1]
    model.weights = np.linalg.solve(gram + ridge * spread[0] / FEATURES * np.eye(len(gram)), right)

    @F.pandas_udf("int")
    def bin_of(stats: pd.Series) -> pd.Series:
        return pd.Series((model.raw(np.stack(stats)) * (BINS - 1)).round().astype(int))

    seen = rows.where("calibrate").groupBy(bin_of("stats").alias("bin")).agg(F.avg("label"), F.count("*")).orderBy("bin").collect()
    if seen:
        bins, share, count = np.array(seen, float).T
        model.steps = (bins / (BINS - 1), isotonic(share, count))
    else:
        model.steps = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return model


def score(stats: DataFrame, model: QualityModel | None) -> DataFrame:
    """``stats`` (with a column ``stats``) plus ``score`` from 0 to 1; 0.5 for all rows without a model."""
    if model is None:
        return stats.withColumn("score", F.lit(0.5))
    known = stats.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(rows: pd.Series) -> pd.Series:
        return pd.Series(known.value.score(np.stack(rows)) if len(rows) else [], dtype=float)

    return stats.withColumn("score", of("stats"))
