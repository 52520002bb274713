"""Near-duplicate embeddings by an exact range join around pivots.

On unit vectors, a cosine of c is a distance of r = sqrt(2 - 2c). Every vector belongs
to the cell of its nearest pivot. If x is within r of some y of another cell, then by the
triangle inequality x is at most 2r further from that cell's pivot than from its own, and
at most r beyond the cell's farthest member. Vectors that meet both bounds visit the
cell, and every cell is then searched on its own. How much the bounds spare depends on
the data: clustered vectors visit few cells, vectors spread evenly over many
dimensions visit most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.components import connected_components
from lakeward.llm.storage import read_corpus, stored

# Cells aim at this many vector components. One task compares at most about twice as many with as many of visitors.
CELL_VALUES = 1 << 20
MOST_PIVOTS = 1_024
VISITORS_AT_ONCE = 512


def directions(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in double precision."""
    matrix = np.array(vectors.tolist(), dtype=np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def usable(vector: str) -> str:
    """SQL condition: the vector has components, all of them finite, and not all zero."""
    return (f"size({vector}) > 0 AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
            f" AND exists({vector}, x -> x <> 0)")


def to_pivots(unit: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector to each pivot."""
    return np.sqrt(np.maximum(0, 2 - 2 * unit @ pivots.T))


def range_links(classes: DataFrame, cosine: float) -> DataFrame:
    """(id, n_links, b) for the ``classes`` (id, copies, vector): partial link counts, and links that connect groups.

    Rows hold either a count for an id or, with a null count, a link between id and b.
    """
    spark = classes.sparkSession
    radius = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    sizes = {row["dims"]: row["n"] for row in classes.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n")).collect()}
    budget = max(1, MOST_PIVOTS // max(1, len(sizes)))
    full = {dims: max(256, CELL_VALUES // dims) for dims in sizes}
    pivots = {}
    for dims, n in sizes.items():
        wanted = min(budget, -(-n // full[dims]))
        rows = classes.where(F.size("vector") == dims).orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").toPandas()
        pivots[dims] = directions(rows["vector"])
    first_cell = dict(zip(pivots, np.cumsum([0] + [len(p) for p in pivots.values()]).tolist()))
    cells = sum(len(p) for p in pivots.values())

    def by_dims(frame: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, int]]:
        for dims, part in frame.groupby(frame["vector"].map(len)):
            yield part, to_pivots(directions(part["vector"]), pivots[dims]), first_cell[dims]

    def reach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, distance, offset in by_dims(frame):
                home, nearest = distance.argmin(axis=1), distance.min(axis=1)
                farthest = np.full(distance.shape[1], -9.0)
                np.maximum.at(farthest, home, nearest)
                yield pd.DataFrame({"cell": np.arange(len(farthest)) + offset, "reach": farthest, "members": np.bincount(home, minlength=len(farthest)),
                                    "visitors": (distance <= nearest[:, None] + 2 * radius).sum(axis=0)})

    members, visitors, farthest = np.zeros(cells, int), np.zeros(cells, int), np.full(cells, -9.0)
    for row in (classes.mapInPandas(reach, "cell int, reach double, members long, visitors long").groupBy("cell")
                       .agg(F.max("reach"), F.sum("members"), F.sum("visitors")).collect()):
        farthest[row[0]], members[row[0]], visitors[row[0]] = row[1:]

    def visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, distance, offset in by_dims(frame):
                home = distance.argmin(axis=1)
                nearest = distance.min(axis=1)[:, None]
                near = (distance <= nearest + 2 * radius) & (distance <= farthest[offset:offset + distance.shape[1]] + radius)
                near[np.arange(len(home)), home] = True
                for cell in np.flatnonzero(near.any(axis=0)):
                    at = np.flatnonzero(near[:, cell])
                    yield part.iloc[at].assign(cell=cell + offset, at_home=home[at] == cell)

    routed = classes.mapInPandas(visits, "id long, copies long, vector array<double>, cell int, at_home boolean")
    # A full cell is cut into slices of members and of visitors; each pair of slices is a task's work.
    most = [2 * full[dims] for dims, p in pivots.items() for _ in p]
    cuts = [(c, max(1, -(-int(m) // size)), max(1, -(-int(v) // size))) for c, (m, v, size) in enumerate(zip(members, visitors, most))]
    plan = spark.createDataFrame(cuts or [(0, 1, 1)], "cell int, member_slices int, visitor_slices int")
    slices = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    work = lambda member, m, v: F.struct(m.alias("member_slice"), v.alias("visitor_slice"), F.lit(member).alias("member"))
    as_visitor = F.transform(slices("member_slices"), lambda m: work(False, m, own("visitor_slices")))
    as_member = F.transform(slices("visitor_slices"), lambda v: work(True, own("member_slices"), v))
    return (routed.join(F.broadcast(plan), "cell")
                  .withColumn("work", F.explode(F.when(F.col("at_home"), F.concat(as_visitor, as_member)).otherwise(as_visitor)))
                  .select("cell", "work.*", "id", "copies", "vector").groupBy("cell", "member_slice", "visitor_slice")
                  .applyInPandas(lambda frame: search(frame, cosine), "id long, n_links long, b long"))


def search(frame: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Count each visitor's links to other members, and connect what is linked.

    Products of 32-bit numbers find the pairs that may be linked. Their error has a bound, by
    which the limit is lowered, so none is missed. Double precision then decides.
    """
    members, visitors = frame[frame["member"]], frame[~frame["member"]]
    found = [pd.DataFrame({"id": [], "n_links": [], "b": []})]
    if not len(members) or not len(visitors):
        return found[0]
    base, ids, copies = directions(members["vector"]), members["id"].to_numpy(), members["copies"].to_numpy()
    rough, limit = base.astype(np.float32).T, np.float32(cosine - (base.shape[1] + 4) * 2.0 ** -23)
    none = np.iinfo(np.int64).max
    for start in range(0, len(visitors), VISITORS_AT_ONCE):
        part = visitors.iloc[start:start + VISITORS_AT_ONCE]
        names, own = part["id"].to_numpy(), directions(part["vector"])
        near = own.astype(np.float32) @ rough >= limit
        _, visitor, member = np.intersect1d(names, ids, assume_unique=True, return_indices=True)
        near[visitor, member] = False
        rows = np.flatnonzero(near.any(axis=1))
        if not len(rows):
            continue
        columns = np.flatnonzero(near[rows].any(axis=0))
        left, right = names[rows], ids[columns]
        close = (own[rows] @ base[columns].T >= cosine) & (left[:, None] != right)
        found.append(pd.DataFrame({"id": left, "n_links": close @ copies[columns], "b": pd.NA}))
        # Both sides take over the smallest id that they are linked to until nothing changes.
        root, before = np.minimum(left, np.where(close, right, none).min(axis=1)), None
        while before is None or (root != before).any():
            before = root
            reached = np.minimum(right, np.where(close, root[:, None], none).min(axis=0))
            root = np.minimum(root, np.where(close, reached, none).min(axis=1))
        links = pd.DataFrame({"id": np.concatenate((left, right)), "b": np.concatenate((root, reached))})
        found.append(links[links["id"] != links["b"]].assign(n_links=pd.NA))
    return pd.concat(found).astype("Int64")[["id", "n_links", "b"]]


def embedding_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    Two vectors are linked if their cosine, in double precision, is at least ``cosine``.
    n_links counts the other rows linked to a row directly, component_id is the smallest
    key reachable through links, and kept marks the row that stands for its component.
    Vectors that are null, empty, zero or not finite, and rows without a key, link with
    nothing and stand for themselves. Vectors of different lengths are never linked.
    Rows that share a key are judged one by one, each by its own vector.
    Equal vectors are searched once for all of them, so many copies cost no more than one.
    """
    given = vectors.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = given.withColumn("vector", F.when(F.col("vec_id").isNotNull() & F.expr(usable("vector")), F.transform("vector", lambda x: x + F.lit(0.0))))
    # Every distinct vector has a number of its own, which is written down with it, as keys may repeat.
    classes = stored(rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("lowest"), F.count("*").alias("copies"))
                         .withColumn("id", F.monotonically_increasing_id()))
    links = stored(range_links(classes.select("id", "copies", "vector"), cosine))
    counts = links.where("b IS NULL").groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.where("b IS NOT NULL").select(F.col("id").alias("a"), "b"))
    named = (classes.join(counts, "id", "left").join(components, F.col("id") == F.col("node"), "left")
                    .select("vector", "lowest", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    lowest = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    found = stored(named.join(lowest, "component").select("vector", "n_links", "component_id"))
    return (rows.join(found, "vector", "left")
                .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id"))
                .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return embedding_groups(read_corpus(spark, folder, "embeddings"))
