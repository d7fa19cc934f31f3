"""Near-duplicate embeddings, found through a product-quantised index.

Unit vectors are filed in coarse lists around trained centroids; what separates a
vector from its centroid is stored as one short code per subspace. A vector is
compared with the lists likely to hold a neighbour. A neighbour lies at most a known
distance away, but seldom straight towards a border: in ``d`` dimensions a step in
a random direction covers about ``1 / sqrt(d)`` of its length that way, so lists are
probed up to ``deviations`` times that far; ``d`` counts the
directions in which the vectors around a centroid really vary. Table lookups give the distance to each
coded vector, and pairs that the code's known error cannot rule out are checked by
exact cosine. Every reported link is therefore true; at three deviations about one
in a thousand may be missed where a vector lies right at a border, fewer elsewhere.
Vectors of different lengths never link; each length has an index and lists of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import components, spanning_links
from tidemark.llm.tables import spread_sample, stored


def centroids(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of ``points``; at most one per point."""
    rng = np.random.default_rng(0)
    centres = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        near = nearest(points, centres)
        size = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, points[:, d], len(centres)) for d in range(points.shape[1])], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    step = max(1, (1 << 22) // len(centres))
    square = (centres ** 2).sum(axis=1)
    return np.concatenate([(square - 2 * points[i:i + step] @ centres.T).argmin(axis=1) for i in range(0, len(points), step)])


def directions(rest: np.ndarray, home: np.ndarray, lists: int, least: int = 16) -> np.ndarray:
    """In how many directions the vectors of each list vary around its centroid.

    Measured by how evenly their variance is spread. Lists with fewer than ``least``
    sampled vectors take the figure of the whole sample.
    """
    def measured(rows):
        whole, shared = (rows ** 2).sum(), ((rows.T @ rows) ** 2).sum()
        # So few rows can't show more directions than there are rows; that share is taken out.
        return 1 / max(shared / whole ** 2 - 1 / len(rows), 1 / rows.shape[1]) if whole else 1.0

    found = np.full(lists, measured(rest))
    members = np.split(np.argsort(home, kind="stable"), np.cumsum(np.bincount(home, minlength=lists))[:-1])
    for i, at in enumerate(members):
        if len(at) >= least:
            found[i] = measured(rest[at])
    return found


class Index:
    """Centroids of the lists, numbered from ``first``, and of each subspace's residuals, for links of cosine at least ``least``."""

    def __init__(self, sample: np.ndarray, lists: int, least: float, deviations: float, first: int = 0, codes: int = 256, width: int = 8):
        self.first, self.least, self.reach = first, least, float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9
        self.lists = centroids(sample, lists)
        home = nearest(sample, self.lists)
        rest = sample - self.lists[home]
        self.border = self.reach * np.minimum(1.0, deviations / np.sqrt(directions(rest, home, len(self.lists))))
        self.parts = np.array_split(np.arange(sample.shape[1]), -(-sample.shape[1] // width))
        self.words = [centroids(rest[:, p], codes) for p in self.parts]

    def encode(self, points: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's code and how far the decoded point lies from it."""
        rest = points - self.lists[home]
        code = np.stack([nearest(rest[:, p], w) for p, w in zip(self.parts, self.words)], axis=1)
        off = sum(((rest[:, p] - w[c]) ** 2).sum(axis=1) for p, w, c in zip(self.parts, self.words, code.T))
        return code.astype(np.uint8), np.sqrt(off)

    def probes(self, points: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(point, list)`` pairs for the later lists whose border with the point's own is near enough."""
        square = (self.lists ** 2).sum(axis=1)
        away = square - 2 * points @ self.lists.T
        away -= away[np.arange(len(points)), home][:, None]
        apart = np.sqrt(np.maximum(square[home][:, None] + square - 2 * self.lists[home] @ self.lists.T, 0))
        return np.nonzero((away <= 2 * self.border[home][:, None] * apart + 1e-9) & (np.arange(len(square)) > home[:, None]))

    def distances(self, points: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances from points to coded members of list ``at``, by table lookup."""
        rest, out = points - self.lists[at], np.zeros((len(points), len(codes)))
        for p, words, code in zip(self.parts, self.words, codes.T):
            table = (rest[:, p] ** 2).sum(axis=1)[:, None] + (words ** 2).sum(axis=1) - 2 * rest[:, p] @ words.T
            out += table[:, code]
        return out


def _unit(vectors) -> np.ndarray:
    points = np.stack([np.asarray(v, np.float64) for v in vectors])
    points /= np.abs(points).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _filed(indexes: dict[int, Index], kind: str):
    """Vectors with their lists and codes; ``indexes`` has one index for each length."""
    def filed(batches):
        for length, b in (part for b in batches for part in b.groupby(b["vec"].map(len))):
            index = indexes[length]
            step = max(1, (1 << 21) // len(index.lists))
            for lo in range(0, len(b), step):
                rows = b.iloc[lo:lo + step]
                points = _unit(rows["vec"])
                home = nearest(points, index.lists)
                who, where = index.probes(points, home)
                code, off = index.encode(points, home)
                packed = [np.asarray(v, kind).tobytes() for v in rows["vec"]]
                own = pd.DataFrame({"list": index.first + home, "node": rows["node"].array, "copies": rows["copies"].array, "home": True,
                                    "point": packed, "code": [c.tobytes() for c in code], "off": off})
                yield pd.concat([own, own.iloc[who].assign(list=index.first + where, home=False)])
    return filed


def _links(indexes: dict[int, Index], kind: str):
    """Links within one tile: per vector how many it has, and the least vector it is connected to."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("home", ascending=False, kind="stable").reset_index(drop=True)
        index = indexes[len(rows["point"].iloc[0]) // np.dtype(kind).itemsize]
        members, at, one_block = int(rows["home"].sum()), int(rows["list"].iloc[0]) - index.first, rows["i"].iloc[0] == rows["j"].iloc[0]
        found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if members:
            points = _unit(np.frombuffer(b"".join(rows["point"]), kind).reshape(len(rows), -1))
            codes = np.frombuffer(b"".join(rows["code"][:members]), np.uint8).reshape(members, -1)
            limit, block = (index.reach + rows["off"].to_numpy()[:members]) ** 2 + 1e-9, rows["own"].to_numpy()
            step = max(64, (1 << 21) // members)
            for lo in range(0, len(rows), step):
                part = slice(lo, lo + step)
                a, b = np.nonzero(index.distances(points[part], at, codes) <= limit)
                a += lo
                once = (a > b) & (one_block | (block[a] != block[b]))
                a, b = a[once], b[once]
                for k in range(0, len(a), 100_000):
                    x, y = a[k:k + 100_000], b[k:k + 100_000]
                    near = np.einsum("ij,ij->i", points[x], points[y]) >= index.least
                    found[0].append(x[near])
                    found[1].append(y[near])
        a, b = map(np.concatenate, found)
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        count = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        least = dict(zip(*spanning_links(node[a], node[b]))) if len(a) else {}
        hit = np.flatnonzero(count)
        return pd.DataFrame({"node": node[hit], "links": count[hit].astype(np.int64), "least": [least.get(n, n) for n in node[hit]]})
    return links


def near_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95,
                 sample_rows: int = 20_000, block: int = 8192, deviations: float = 3.0) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and name the groups that the links form.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the least id reachable) and ``kept`` (whether that
    is the row's own). Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing; all others link with vectors of their
    own length. Equal vectors are compared once and counted as often as they occur. A list of more than ``block`` rows is compared block
    against block. ``deviations`` sets how far lists are probed (see above; infinity
    finds every link). Other columns are not read.
    """
    vec = F.col(vector_col).cast("array<double>")
    kind = "<f4" if dict(embeddings.dtypes)[vector_col] == "array<float>" else "<f8"  # as exact as the input
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), vec.alias("vec"))
    usable = (F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vec", lambda x: x != 0))
    usable = F.coalesce(usable, F.lit(False))
    nodes = stored(rows.where(usable).groupBy("vec").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                   .withColumn("node", F.monotonically_increasing_id()), "vectors")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    lengths = dict(map(tuple, nodes.groupBy(F.size("vec")).count().collect()))
    if lengths:
        sample, indexes, first = {n: [] for n in lengths}, {}, 0
        for r in spread_sample(nodes, sample_rows, F.col("node"), F.size("vec"), 500).select("vec").toLocalIterator():
            sample[len(r["vec"])].append(np.array(r["vec"]))
        for n in sorted(lengths):
            indexes[n] = Index(_unit(sample.pop(n)), int(np.ceil(np.sqrt(lengths[n]) / 2)), least, deviations, first)
            first += len(indexes[n].lists)
        filed = stored(nodes.select("node", "copies", "vec").mapInPandas(
            _filed(indexes, kind), "list int, node long, copies long, home boolean, point binary, code binary, off double"), "vector-lists")
        crowded = filed.groupBy("list").count().select("list", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
        tiles = (filed.join(crowded, "list").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other", "blocks"))
        links = stored(tiles.groupBy("list", "i", "j").applyInPandas(_links(indexes, kind), "node long, links long, least long"), "vector-links")
        groups = components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
        named = (nodes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                 .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
        least_id = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
        named = named.join(least_id, "component").select(
            "vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
        alone = alone.union(rows.where(usable).join(named, "vec").select("vec_id", "n_links", "component_id"))
    return alone.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark, data_dir: str) -> DataFrame:
    """Which embeddings are near duplicates of one another, by cosine of at least 0.95."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
