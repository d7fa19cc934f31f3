"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined by k-means on whole numbers, so results are exact and do not
depend on how rows are split. Most of the distances are never computed. Every part
keeps its own entry with an upper bound on its distance, its next closest entries with
a lower bound for each, and one outer bound for all others. When entries move, bounds
move by as much; only a part whose bounds overlap is looked at again, in whole numbers,
and only one that reaches the outer bound is compared with every entry. How many
entries are kept follows from how many the last round needed.

Rows with their bounds are a table that each round reads and writes anew. Only codebooks
and their sums, of a fixed size for vectors of one length, reach the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import Rewritten, stored

_STATE = "own array<tinyint>, upper array<float>, near array<tinyint>, low array<float>, outer array<float>, looked array<tinyint>"


def _up(x: np.ndarray) -> np.ndarray:
    """As 32-bit numbers, never smaller."""
    return np.nextafter(x.astype(np.float32), np.float32(np.inf))


def _down(x: np.ndarray) -> np.ndarray:
    """As 32-bit numbers, never larger."""
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances from each point to its own row of ``entries``, or to all of them."""
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def search(points: np.ndarray, entries: np.ndarray, listed: int):
    """Compare points with every entry; the lower number wins ties."""
    apart = squares(points, entries)
    order = np.argsort(apart, axis=1, kind="stable")
    away = np.sqrt(np.take_along_axis(apart, order, axis=1))
    outer = away[:, listed + 1] if listed + 1 < len(entries) else np.full(len(points), np.inf)
    return order[:, 0], _up(away[:, 0]), order[:, 1:listed + 1], _down(away[:, 1:listed + 1]), _down(outer)


def follow(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, own, upper, near, low, outer):
    """Bring the bounds up to date after every entry has ``moved`` and settle the parts they leave open.

    Also returns how many listed entries each part had to consider, one more than
    there are if it was compared with all.
    """
    listed = near.shape[1]
    upper = _up(upper.astype(float) + moved[own])
    low, outer = _down(low.astype(float) - moved[near]), _down(outer.astype(float) - moved.max())
    # In this order each bound holds for its entry and for all that follow.
    rising = np.minimum.accumulate(np.column_stack([low, outer])[:, ::-1], axis=1)[:, ::-1]
    looked = np.zeros(len(points), np.int64)
    at = np.flatnonzero(upper >= rising[:, 0])
    upper[at] = _up(np.sqrt(squares(points[at], entries[own[at]][:, None])[:, 0]))
    looked[at] = (upper[at, None] >= rising[at]).sum(axis=1)

    at = np.flatnonzero((looked > 0) & (looked <= listed))
    rivals = np.column_stack([own[at], near[at]])
    apart = squares(points[at], entries[rivals])
    order = np.argsort(apart * len(entries) + rivals, axis=1)
    rivals, away = np.take_along_axis(rivals, order, axis=1), np.sqrt(np.take_along_axis(apart, order, axis=1))
    own[at], near[at], upper[at], low[at] = rivals[:, 0], rivals[:, 1:], _up(away[:, 0]), _down(away[:, 1:])

    at = np.flatnonzero(looked > listed)
    own[at], upper[at], near[at], low[at], outer[at] = search(points[at], entries, listed)
    return own, upper, near, low, outer, looked


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists, one row each."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def _lists(rows: np.ndarray, kind) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows, kind).ravel()))


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; so large ones that squares would overflow are cut."""
    most = min(2.0 ** 30, np.floor(np.sqrt(2.0 ** 58 / max(1, vectors.shape[1])) / 2))
    with np.errstate(over="ignore"):
        return np.floor(np.clip(vectors * float(scale), -most, most)).astype(np.int32)


class Codebooks:
    """The entries of every part position for vectors of one length."""

    def __init__(self, points: np.ndarray, parts: int):
        self.cuts = np.array_split(np.arange(points.shape[1]), parts)
        self.entries = [points[:, cut] for cut in self.cuts]

    def updated(self, totals: dict) -> tuple[Codebooks, list[np.ndarray]]:
        """Entries at the rounded-down mean of their parts, and how far each moved; unused ones stay."""
        new, moved = Codebooks.__new__(Codebooks), []
        new.cuts, new.entries = self.cuts, [e.copy() for e in self.entries]
        for p, entries in enumerate(new.entries):
            for e in range(len(entries)):
                if (p, e, -1) in totals:
                    entries[e] = [totals[p, e, i] // totals[p, e, -1] for i in range(entries.shape[1])]
            moved.append(np.sqrt(((entries - self.entries[p]) ** 2).sum(axis=1)) * (1 + 1e-9))  # never less than the true way
        return new, moved

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, by part, entry and position."""
        return hashlib.sha256(",".join(str(x) for part in self.entries for x in part.ravel().tolist()).encode()).hexdigest()


def _assigned(books: Codebooks, moved: list[np.ndarray] | None, listed: int, had: int, scale: int):
    """Rows with their parts' entries and bounds, found anew from the vectors or carried on from the round before."""
    def assigned(batches):
        for b in batches:
            n = b.num_rows
            if moved is None:
                small = whole_numbers(_matrix(b.column("vec")), scale)
            else:
                small = _matrix(b.column("point"))
                own, upper, outer = (_matrix(b.column(c)) for c in ("own", "upper", "outer"))
                near, low = (_matrix(b.column(c)).reshape(n, len(books.cuts), had) for c in ("near", "low"))
            points, out = small.astype(np.int64), []
            for p, cut in enumerate(books.cuts):
                if moved is None:
                    out.append((*search(points[:, cut], books.entries[p], listed), np.zeros(n)))
                    continue
                # A shorter list leaves the bounds of its last entries to the outer one.
                rest = np.column_stack([low[:, p, listed:], outer[:, p]]).min(axis=1)
                out.append(follow(points[:, cut], books.entries[p], moved[p], own[:, p].astype(np.int64), upper[:, p],
                                  near[:, p, :listed].astype(np.int64), low[:, p, :listed], rest))
            columns = [np.stack(c, axis=1).reshape(n, -1) for c in zip(*out)]
            kinds = (np.int8, np.float32, np.int8, np.float32, np.float32, np.int8)
            yield pa.RecordBatch.from_arrays([b.column("row"), _lists(small, np.int32), *map(_lists, columns, kinds)],
                                             ["row", "point", "own", "upper", "near", "low", "outer", "looked"])
    return assigned


def _totals(books: Codebooks):
    """Per entry the sum of its parts' components (``place`` 0 onwards) and their number (-1); what was looked at as part -1."""
    def totals(batches):
        sums = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in books.entries]
        looked = np.zeros(128, np.int64)
        for b in batches:
            points, own = _matrix(b.column("point")).astype(np.int64), _matrix(b.column("own"))
            looked += np.bincount(_matrix(b.column("looked")).ravel(), minlength=128)
            for p, cut in enumerate(books.cuts):
                for e, total in enumerate(sums[p]):
                    members = points[own[:, p] == e]
                    total += np.append(members[:, cut].sum(axis=0), len(members))
        rows = [(p, e, i if i < len(s) - 1 else -1, int(x)) for p, part in enumerate(sums)
                for e, s in enumerate(part) if s[-1] for i, x in enumerate(s)]
        rows += [(-1, int(z), 0, int(looked[z])) for z in np.flatnonzero(looked)]
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["part", "entry", "place", "total"])
    return totals


def _coded(books: Codebooks):
    def coded(batches):
        for b in batches:
            points, own = _matrix(b.column("point")).astype(np.int64), _matrix(b.column("own"))
            error = sum(squares(points[:, cut], books.entries[p][own[:, p]][:, None])[:, 0] for p, cut in enumerate(books.cuts))
            codes = [bytes(c).hex() for c in own.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([b.column("row"), pa.array(codes, pa.string()), pa.array(error, pa.int64())], ["row", "code", "error"])
    return coded


def _fitting(counts: dict[int, int], listed: int, least: int) -> int:
    """The shortest list that would have spared 99 of 100 parts the comparison with every entry."""
    total, so_far = sum(counts.values()), 0
    for z in range(listed):
        so_far += counts.get(z, 0)
        if z >= least and 100 * so_far >= 99 * total:
            return z
    return listed


def _one_length(rows: DataFrame, length: int, parts: int, entries: int, rounds: int, scale: int) -> tuple[DataFrame, Codebooks]:
    first = rows.orderBy(F.isnull("row.id"), "row.id", "vec").limit(entries).select("vec").collect()
    points = whole_numbers(np.array([r[0] for r in first], float).reshape(len(first), length), scale)
    books, moved = Codebooks(points.astype(np.int64), parts), None
    listed = had = min(len(first) - 1, max(1, entries // 4))
    kind = rows.schema["row"].dataType.simpleString()
    schema = f"row {kind}, point array<int>, {_STATE}"
    state = Rewritten(rows.sparkSession, "vector-bounds")
    for _ in range(rounds):
        rows = state.write(rows.mapInArrow(_assigned(books, moved, listed, had, scale), schema))
        sums = rows.select("point", "own", "looked").mapInArrow(_totals(books), "part int, entry int, place int, total long")
        totals = {tuple(r[:3]): int(r[3]) for r in sums.groupBy("part", "entry", "place").agg(
            F.sum(F.col("total").cast("decimal(38,0)"))).collect()}
        had = listed
        if moved is not None:  # the first round compares everything
            listed = _fitting({z: n for (p, z, _), n in totals.items() if p == -1}, listed, entries // 8)
        books, moved = books.updated(totals)
    last = rows.mapInArrow(_assigned(books, moved, listed, had, scale), schema)
    result = stored(last.mapInArrow(_coded(books), f"row {kind}, code string, error long"), "vector-codes")
    state.remove()
    return result, books


def vector_codes(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", carried: tuple = (), parts: int = 8,
                 entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, dict[int, Codebooks]]:
    """Codes for all usable vectors, and the codebooks by vector length.

    Each component times ``scale`` is rounded down to a whole number. A vector is cut
    into ``parts`` equal runs (the first ones longer where the length does not divide).
    Codebooks start as the vectors with the least ids, those without one last. Each of
    ``rounds`` rounds moves every entry to the rounded-down mean of its nearest parts.

    Returns ``row`` (a struct of ``id`` and the ``carried`` columns), ``code`` (two hex
    digits a part), ``error`` (squared distance to the coded vector, in scaled units) and
    ``length``. Rows whose vector is null or holds null or non-finite components are left
    out. Vectors of different lengths have codebooks of their own; empty ones have a code
    without error. Repeated rows and ids all count and all come back. Components so large
    that squares would not fit a 64-bit number (beyond 8192 for 64 components) are cut
    to the largest that does.
    """
    vec = F.col(vector_col).cast("array<double>")
    rows = embeddings.select(F.struct(F.col(id_col).alias("id"), *carried).alias("row"), vec.alias("vec"))
    for x in ("inf", "-inf", "nan"):  # what is missing may be any of these, so nulls don't pass either
        rows = rows.where(~F.array_contains("vec", float(x)))
    done, books = None, {}
    for r in rows.groupBy(F.size("vec").alias("length")).count().orderBy("length").collect():
        coded, books[r["length"]] = _one_length(rows.where(F.size("vec") == r["length"]), r["length"], parts, entries, rounds, scale)
        coded = coded.withColumn("length", F.lit(r["length"]))
        done = coded if done is None else done.union(coded)
    if done is None:
        done = rows.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).alias("length"))
    return done, books


def embedding_codes(spark, data_dir: str) -> DataFrame:
    """Every embedding as eight entry numbers, with what the code loses, by vector and by label."""
    coded, books = vector_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"), carried=("label",))
    digests = F.create_map(*[F.lit(x) for n, b in books.items() for x in (n, b.digest())]) if books else F.create_map(F.lit(0), F.lit(""))
    rows = coded.select(F.col("row.id").alias("vec_id"), "code", "error", "length", F.col("row.label").alias("label"))
    by_label = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", digests[F.col("length")].alias("codebooks_sha256"))
