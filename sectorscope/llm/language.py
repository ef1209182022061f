"""Language identification by a convolutional network over bytes, in numpy.

Every text is cut into windows of fixed length.  Filters of several widths run
over the bytes of a window, each filter's strongest response is kept, and a
softmax layer turns the responses into languages.  A document's scores are the
means over its windows, weighted by how much text each holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256
STRIDE = 2
WIDTHS = (3, 4, 6)
EMBED = 8
FILTERS = 16
#: Rows sorted for each row of the training sample.
PRESAMPLE = 2
LETTER = regex.compile(r"\p{L}")


def windows(text: bytes) -> np.ndarray:
    """All bytes of ``text`` in rows of ``WINDOW``; the last row is filled with zeros."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


@dataclass
class ByteNet:
    """Weights of a trained network and the languages it tells apart."""

    languages: list[str]
    embed: np.ndarray
    filters: list[np.ndarray]
    bias: list[np.ndarray]
    out: np.ndarray
    out_bias: np.ndarray

    def _views(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, the embedded bytes under every filter position, one row each."""
        e = self.embed[x]
        n, length, d = e.shape
        for width in WIDTHS:
            places = (length - width) // STRIDE + 1
            view = np.lib.stride_tricks.as_strided(e, (n, places, width * d), (e.strides[0], STRIDE * e.strides[1], e.strides[2]))
            yield np.ascontiguousarray(view).reshape(n * places, width * d)

    def pooled(self, x: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each window, at least 0."""
        best = [(v @ f).reshape(len(x), -1, FILTERS).max(axis=1) + b for v, f, b in zip(self._views(x), self.filters, self.bias)]
        return np.maximum(np.concatenate(best, axis=1), 0)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = self.pooled(x) @ self.out + self.out_bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def fit(texts: list[bytes], languages: list[str], epochs: int = 12, batch: int = 32, rate: float = 0.004, seed: int = 7) -> ByteNet:
    """Train on one window for each text, by gradient descent with running moments (Adam)."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    net = ByteNet(
        names, rng.standard_normal((256, EMBED)).astype(np.float32), [normal(w * EMBED, FILTERS) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS], normal(FILTERS * len(WIDTHS), len(names)), np.zeros(len(names), np.float32),
    )
    x = np.concatenate([windows(t[:WINDOW]) for t in texts])
    y = np.searchsorted(names, languages)
    weights = [net.embed, *net.filters, *net.bias, net.out, net.out_bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows = order[at : at + batch]
            step += 1
            for w, g, m, v in zip(weights, _gradients(net, x[rows], y[rows]), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return net


def _gradients(net: ByteNet, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy, in the order embed, filters, biases, output weights, output bias."""
    n, kept, tops = len(x), [], []
    for view, f, b in zip(net._views(x), net.filters, net.bias):
        z = (view @ f).reshape(n, -1, FILTERS)
        top = z.argmax(axis=1)
        kept.append(np.take_along_axis(z, top[:, None], axis=1)[:, 0] + b)
        tops.append((view.reshape(n, -1, view.shape[1]), top))
    pooled = np.concatenate(kept, axis=1)
    active = np.maximum(pooled, 0)
    z = active @ net.out + net.out_bias
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(n), y] -= 1
    p /= n
    back = (p @ net.out.T) * (pooled > 0)
    embed, filters, biases = np.zeros_like(net.embed), [], []
    for k, (width, (view, top)) in enumerate(zip(WIDTHS, tops)):
        d = back[:, k * FILTERS : (k + 1) * FILTERS]
        under = view[np.arange(n)[:, None], top]
        filters.append(np.einsum("nfi,nf->if", under, d, optimize=True))
        biases.append(d.sum(axis=0))
        pull = (d[:, :, None] * net.filters[k].T[None]).reshape(n, FILTERS, width, EMBED)
        at = x[np.arange(n)[:, None, None], STRIDE * top[:, :, None] + np.arange(width)]
        np.add.at(embed, at, pull)
    return [embed, *filters, *biases, active.T @ p, p.sum(axis=0)]


def train(docs: DataFrame, per_language: int = 1500) -> ByteNet | None:
    """A network fitted on labelled rows of ``docs``; None if no row has both text and lang.

    At most ``per_language`` rows of each language are used, chosen by a hash
    of their id and text, with one window from a hashed place of each.  A
    language with letters in few of its texts may give fewer.
    """
    mix = F.xxhash64("doc_id", "text")
    chars = F.char_length("text")
    place: Column = (F.pmod(mix, F.greatest(chars - WINDOW, F.lit(1))) + 1).cast("int")
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", mix.alias("mix"), F.substring(F.col("text"), place, F.lit(WINDOW)).alias("part")
    )
    # Languages can hold most rows, so hashes that surely lie beyond the sample go before rows are sorted by language.
    sizes = docs.where("lang IS NOT NULL").groupBy("lang").count().collect()
    if not sizes:
        return None
    n = F.create_map(*[F.lit(x) for row in sizes for x in row])[F.col("lang")]
    rows = rows.where((F.col("mix") / 2.0**64 + 0.5) * n <= PRESAMPLE * per_language)
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("mix"))
    sample = rows.withColumn("nth", nth).where(F.col("nth") <= per_language).select("lang", "part").orderBy("lang", "part").toPandas()
    if sample.empty:
        return None
    return fit([t.encode() for t in sample["part"]], sample["lang"].tolist())


def identify(docs: DataFrame, net: ByteNet | None, rows: int = 64) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``: the likeliest language of the whole text and its mean probability.

    Null texts, texts without a letter and everything that an untrained
    network (None) sees get ``und`` with score 0.  ``rows`` windows are
    computed at a time, whatever the length of a text.  Other columns and
    repeated rows stay, except former columns of those two names.
    """
    model = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("lang_pred string, score double")
    def of(column: pd.Series) -> pd.DataFrame:
        net = model.value
        names, scores = ["und"] * len(column), np.zeros(len(column))
        texts = [(i, t.encode()) for i, t in enumerate(column) if net and t and LETTER.search(t)]
        total = np.zeros((len(column), len(net.languages) if net else 1))
        waiting, owners, held = [], [], 0
        for k, (i, text) in enumerate(texts):
            cut = windows(text)
            waiting.append(cut)
            owners.append(np.full(len(cut), i))
            held += len(cut)
            if held < rows and k < len(texts) - 1:
                continue
            x, own = np.concatenate(waiting), np.concatenate(owners)
            for at in range(0, len(x), rows):
                part = x[at : at + rows]
                np.add.at(total, own[at : at + rows], net.probabilities(part) * (part != 0).sum(axis=1, keepdims=True))
            waiting, owners, held = [], [], 0
        for i, _ in texts:
            best = int(total[i].argmax())
            names[i], scores[i] = net.languages[best], min(1.0, total[i, best] / total[i].sum())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, of("text").alias("_language")).select(*kept, "_language.lang_pred", "_language.score")
