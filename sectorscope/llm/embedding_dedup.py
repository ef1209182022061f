"""Near-duplicate embeddings by NN-descent.

Equal vectors are merged first.  A neighbour graph starts from vectors that
are close in a few orders of cross-polytope hashes.  Rounds of local joins
then compare the neighbours of each vector with one another, since a
neighbour's neighbour is likely a neighbour, until hardly any list improves.
Vectors whose lists are full of links may have more than the list can hold.
A link that no list holds joins two of them, so they are compared with one
another, tile by tile, and links between components leave the tasks.  An audit
compares a few of the other vectors with all; if one of them misses a link,
lists double in length and the descent goes on.  At the end every component is
compared within itself, and only counts leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.ann_search import Rotations, usable
from sectorscope.llm.graph import connected_components
from sectorscope.llm.staging import sorted_groups, staged, tiled

#: Neighbours in hash order that are compared at the start, and vectors of a component compared in one task.
BLOCK, TILE = 128, 2048
AUDITED = 256


def _top(ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` most similar other rows of each row."""
    near = vectors @ vectors.T
    np.fill_diagonal(near, -2)
    near[ids[:, None] == ids[None, :]] = -2
    k = min(k, len(ids) - 1)
    col = np.argpartition(-near, k - 1, axis=1)[:, :k].ravel()
    row = np.repeat(np.arange(len(ids)), k)
    found = pd.DataFrame({"a": ids[row], "b": ids[col], "near": near[row, col]})
    return found[found["near"] > -2]


def _start(vectors: DataFrame, k: int, orders: int = 4) -> DataFrame:
    """First neighbours (a, b, near): the best within blocks of each hash order."""
    width = vectors.agg(F.max(F.size("unit"))).first()[0]
    rotations = Rotations(width, 3 * orders, seed=9)

    @F.pandas_udf("array<long>")
    def places(units: pd.Series) -> pd.Series:
        x, base = np.stack(units), 2 * rotations.size
        corner = [rotations.corners(x, t, 1)[:, 0] for t in range(3 * orders)]
        return pd.Series(list(np.stack([(corner[3 * o] * base + corner[3 * o + 1]) * base + corner[3 * o + 2] for o in range(orders)], axis=1)))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(frames, ["order", "label"]):
            ids, x = group["id"].to_numpy(), np.stack(group["unit"])
            for at in range(0, max(1, len(ids) - BLOCK // 2), BLOCK // 2):  # blocks overlap by half
                if len(ids[at : at + BLOCK]) > 1:
                    yield _top(ids[at : at + BLOCK], x[at : at + BLOCK], k)

    placed = vectors.select("id", "label", "unit", F.posexplode(places("unit")).alias("order", "place"))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(parts, "order", "label", "place", "id").sortWithinPartitions("order", "label", "place", "id")
    return ordered.mapInPandas(compare, "a long, b long, near double")


def _longest_lists(found: DataFrame, k: int) -> DataFrame:
    best = found.groupBy("a", "b").agg(F.max("near").alias("near"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("near"), "b"))
    return best.withColumn("r", rank).where(F.col("r") <= k).drop("r")


def _local_joins(lists: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Compare the neighbours of each vector, in both directions, with one another and with it."""
    spokes = lists.select(F.col("a").alias("hub"), F.col("b").alias("id")).unionByName(
        lists.select(F.col("b").alias("hub"), F.col("a").alias("id"))
    )
    # A hub that very many vectors list is dealt over several groups, with the hub itself in each.
    share = F.when(F.col("n") > 8 * k, F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / (8 * k)))).otherwise(0).cast("int")
    spokes = spokes.distinct().join(lists.groupBy(F.col("b").alias("hub")).agg(F.count("*").alias("n")), "hub", "left")
    spokes = spokes.select("hub", "id", F.coalesce(share, F.lit(0)).alias("share"))
    spokes = spokes.unionByName(spokes.select("hub", F.col("hub").alias("id"), "share").distinct())

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for group in sorted_groups(frames, ["hub", "share"]):
            if len(group) > 1:
                held.append(_top(group["id"].to_numpy(), np.stack(group["unit"]), k))
                size += len(held[-1])
            if size > 50_000:
                yield pd.concat(held).groupby(["a", "b"], as_index=False)["near"].max()
                held, size = [], 0
        if held:
            yield pd.concat(held).groupby(["a", "b"], as_index=False)["near"].max()

    dealt = spokes.join(vectors.select("id", "unit"), "id").repartition("hub", "share").sortWithinPartitions("hub", "share")
    return dealt.select("hub", "share", "id", "unit").mapInPandas(compare, "a long, b long, near double")


def _audit(vectors: DataFrame, full: DataFrame, threshold: float, k: int) -> DataFrame:
    """All links (a, b, near) of up to ``AUDITED`` vectors not in ``full``, chosen by a hash of their ids and ``k``."""
    chosen = vectors.join(full, "id", "left_anti").orderBy(F.xxhash64("id", F.lit(k)), "id").limit(AUDITED).select("id", "label", "unit").toPandas()
    if chosen.empty:
        return vectors.sparkSession.createDataFrame([], "a long, b long, near double")
    sample = vectors.sparkSession.sparkContext.broadcast((chosen["id"].to_numpy(), chosen["label"].to_numpy(), np.stack(chosen["unit"])))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, labels, units = sample.value
        for frame in frames:
            near = np.stack(frame["unit"]) @ units.T
            row, col = np.nonzero((near >= threshold) & (frame["label"].to_numpy()[:, None] == labels[None, :]))
            yield pd.DataFrame({"a": ids[col], "b": frame["id"].to_numpy()[row], "near": near[row, col]}).query("a != b")

    return vectors.select("id", "label", "unit").mapInPandas(compare, "a long, b long, near double")


def _links_between(vectors: DataFrame, components: DataFrame, full: DataFrame, threshold: float) -> DataFrame:
    """(a, b) components that a link between two vectors of ``full`` joins."""
    members = full.join(vectors.select("id", "label", "unit"), "id").join(components.withColumnRenamed("node", "id"), "id")
    several = members.groupBy("label").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
    cells = tiled(members, several.where("least < most"), ["label"], TILE, F.col("id"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(frames, ["label", "i", "j"]):
            own, side, x = group["component"].to_numpy(), group["side"].to_numpy(), np.stack(group["unit"])
            left, right = own[side != 1], own[side != 0]
            a, b = np.nonzero((x[side != 1] @ x[side != 0].T >= threshold) & (left[:, None] != right[None, :]))
            yield pd.DataFrame({"a": left[a], "b": right[b]}).drop_duplicates()

    dealt = cells.repartition("label", "i", "j").sortWithinPartitions("label", "i", "j")
    return dealt.select("label", "i", "j", "side", "component", "unit").mapInPandas(compare, "a long, b long")


def _counts(vectors: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """(id, links): vectors of the same component at least ``threshold`` similar, copies included, itself not."""
    members = components.select(F.col("node").alias("id"), "component").join(vectors.select("id", "unit", "copies"), "id")
    cells = tiled(members, components.groupBy("component").agg(F.count("*").alias("n")), ["component"], TILE, F.col("id"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(frames, ["component", "i", "j"]):
            ids, side, copies = group["id"].to_numpy(), group["side"].to_numpy(), group["copies"].to_numpy()
            x = np.stack(group["unit"])
            close = x[side != 1] @ x[side != 0].T >= threshold
            if side[0] == 2:
                np.fill_diagonal(close, False)
                yield pd.DataFrame({"id": ids, "links": close @ copies})
            else:
                yield pd.DataFrame({"id": ids[side == 0], "links": close @ copies[side == 1]})
                yield pd.DataFrame({"id": ids[side == 1], "links": copies[side == 0] @ close})

    dealt = cells.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
    return dealt.mapInPandas(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicates(rows: DataFrame, threshold: float = 0.93, neighbours: int = 12, recall: float = 0.999) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of (vec_id, embedding, label).

    Vectors link when their labels are equal and not null and their cosine is
    at least ``threshold``.  Null and zero vectors, and those with null or
    non-finite components, link with nothing and form their own components.
    The component id is the smallest id reachable over links.  Rows with a
    null id are returned without links and with a null component.
    """
    norm = F.sqrt(F.aggregate(F.col("v"), F.lit(0.0), lambda a, x: a + x * x))
    usable_rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("v")
    )
    keyed = staged(usable_rows.withColumn("unit", F.transform("v", lambda x: x / norm)).drop("v"), "dedup-units")
    width = keyed.agg(F.max(F.size("unit"))).first()[0]
    plain = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not width:
        return plain
    keyed = keyed.where(F.size("unit") == width)
    vectors = staged(keyed.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")), "dedup-vectors")
    k = neighbours
    lists = staged(_longest_lists(_start(vectors, k), k), "dedup-lists")
    while True:
        links = -1
        while (now := lists.where(F.col("near") >= threshold).count()) > links * 1.001:
            links = now
            lists = staged(_longest_lists(lists.unionByName(_local_joins(lists, vectors, k)), k), "dedup-lists")
        edges = lists.where(F.col("near") >= threshold).select("a", "b")
        components = connected_components(edges, "dedup-components")
        length = lists.groupBy(F.col("a").alias("id")).agg(F.count("*").alias("n"), F.min("near").alias("last"))
        full = staged(length.where((F.col("n") >= k) & (F.col("last") >= threshold)).select("id"), "dedup-full")
        audit = staged(_audit(vectors, full, threshold, k), "dedup-audit")
        end = lambda c: components.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}"))
        whole = F.min(F.coalesce(F.col("of_a") == F.col("of_b"), F.lit(False)).cast("int")).alias("whole")
        checked = audit.join(end("a"), "a", "left").join(end("b"), "b", "left").groupBy("a").agg(whole).agg(
            F.count("*"), F.coalesce(F.sum("whole"), F.lit(0))
        ).first()
        if checked[1] >= recall * checked[0]:
            break
        k *= 2
        lists = staged(_longest_lists(lists.unionByName(audit), k), "dedup-lists")
    joined = components.union(audit.select("a", "b")).union(_links_between(vectors, components, full, threshold))
    components = connected_components(joined, "dedup-components")
    counts = _counts(vectors, components, threshold)
    known = vectors.select("id", "label", "unit", "copies").join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    members = keyed.join(known, ["label", "unit"]).select(
        F.col("vec_id").alias("_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
        F.coalesce("component", "id").alias("_component"),
    ).distinct()
    return rows.select("vec_id").join(members, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("_component", "vec_id").alias("component_id")
    )
