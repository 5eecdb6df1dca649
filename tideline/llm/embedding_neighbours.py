"""Near-duplicate embeddings by a PCA-ordered, tiled comparison.

Equal vectors are first made one class. The classes of a label are dealt into tiles of bounded size, and each
pair of tiles is compared by one task. A principal-component basis puts the directions with the most variance
first: products are summed over the leading dimensions, the rest is bounded by the norms of what is left of
both vectors, and vectors that can reach the threshold with no other are dropped on the way. What remains is
decided by the cosine of the original vectors in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.components import connected_components
from tideline.llm.work import WorkTables

_STEP = 16


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1. Scaled by the largest component first, so that no norm overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def leading_basis(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal columns, the direction with the largest second moment of unit vectors first."""
    vectors = unit(vectors)
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def linked(x: np.ndarray, y: np.ndarray, basis: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows of x, rows of y, matrix between them that is true where the cosine is at least ``threshold``)."""
    x, y = unit(x), unit(y)
    a, b = x @ basis, y @ basis
    rest = [np.sqrt(np.maximum(0, np.cumsum((v * v)[:, ::-1], axis=1)[:, ::-1])) for v in (a, b)]
    rows, cols, total = np.arange(len(x)), np.arange(len(y)), np.zeros((len(x), len(y)))
    for at in range(0, basis.shape[1], _STEP):
        to = at + _STEP
        total += a[rows, at:to] @ b[cols, at:to].T
        most = total if to >= basis.shape[1] else total + np.outer(rest[0][rows, to], rest[1][cols, to])
        can = most >= threshold - 1e-6
        keep = can.any(1), can.any(0)
        rows, cols, total = rows[keep[0]], cols[keep[1]], total[np.ix_(*keep)]
        if not len(rows):
            break
    return rows, cols, x[rows] @ y[cols].T >= threshold


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", tile_rows: int = 2048, basis_rows: int = 4000) -> DataFrame:
    """One row per input row: vec_id, n_links (other vectors linked directly), component_id (smallest id
    reachable by links, its own included) and kept (vec_id = component_id).

    Two vectors link if their labels are equal and not null, they have the same length and their cosine is at
    least ``threshold``. Vectors that are null, empty, zero or hold null or non-finite values link with
    nothing, and neither do rows without an id. Rows that repeat link with each other. The basis is fitted on
    ``basis_rows`` vectors; it decides how early a comparison stops, not its outcome.
    """
    work = WorkTables(vectors.sparkSession, "embedding-neighbours")
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda v: v != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    good = rows.where(usable)
    classes = work.save(good.groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
                        .withColumn("node", F.monotonically_increasing_id()))

    sample = classes.select("vector").orderBy(F.xxhash64("vector")).limit(basis_rows).toArrow().column("vector").to_pylist()
    bases = {n: leading_basis(np.array([v for v in sample if len(v) == n])) for n in {len(v) for v in sample}}

    size = F.size("vector").alias("size")
    tiles = classes.groupBy("label", size).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    dealt = (classes.withColumn("size", size).join(tiles, ["label", "size"])
             .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        first = pair["tile"] == pair["low"].iloc[0]
        sides = (pair[first], pair) if pair["low"].iloc[0] == pair["high"].iloc[0] else (pair[first], pair[~first])
        (x, y), (i, j) = (np.stack(s["vector"]) if len(s) else np.zeros((0, 1)) for s in sides), (s["node"].to_numpy() for s in sides)
        none = pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")
        if not len(x) or not len(y):
            return none
        rows, cols, link = linked(x, y, bases.get(x.shape[1], np.eye(x.shape[1])), threshold)
        i, j = i[rows], j[cols]
        link &= i[:, None] != j[None, :]
        found = [(i, link, sides[1]["copies"].to_numpy()[cols])]
        if sides[1] is not pair:
            found.append((j, link.T, sides[0]["copies"].to_numpy()[rows]))
        # Every node's smallest partner; the rest of the graph follows from these and from what is left of them.
        root_i, root_j = i.copy(), j.copy()
        while link.any():
            new_i = np.minimum(root_i, np.where(link, root_j[None, :], np.iinfo(np.int64).max).min(1))
            new_j = np.minimum(root_j, np.where(link, new_i[:, None], np.iinfo(np.int64).max).min(0))
            if (new_i == root_i).all() and (new_j == root_j).all():
                break
            root_i, root_j = new_i, new_j
        out = pd.concat([none, *(pd.DataFrame({"node": n, "links": m @ c, "root": r}) for (n, m, c), r in zip(found, (root_i, root_j)))])
        return out[out["links"] > 0].astype("int64")

    compared = work.save(
        dealt.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
        .groupBy("label", "size", "low", "high").applyInPandas(compare, "node long, links long, root long"))
    roots = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")), work)
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (classes.join(links, "node", "left").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    components = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = work.save(nodes.join(components, "root").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (good.join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
