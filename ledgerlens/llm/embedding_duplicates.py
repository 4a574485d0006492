"""Link embeddings that point the same way.

For unit vectors a cosine of at least c is a squared distance of at most
2 - 2c. After a rotation each vector is split into low-dimensional blocks: a
pair within the budget must, by the pigeonhole principle, stay within the
budget's proportional share in at least one block. Vectors are dealt out by
ranges of their leading coordinate, ranges closer than the whole budget meet in
one task each, and there the pairs within range in any block are verified with
the exact cosine in double precision. Links are counted and connected inside
the task, so pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.tables import connected_components, saved, shuffle_partitions

BLOCKS = 4
# The most vectors, and numbers in them, that a range holds on average. Each
# vector is copied to every range in reach, so fewer ranges mean fewer copies.
VECTORS_PER_RANGE = 20_000
NUMBERS_PER_RANGE = 2_000_000
# Vectors on each side that a task compares at once.
TILE = 2000
# Vectors that set the rotation; it changes how fast the join is, not what it finds.
ROTATION_SAMPLE = 2000

LINKS = T.StructType([T.StructField("rep", T.LongType()), T.StructField("links", T.LongType()), T.StructField("low", T.LongType())])
LINK_ROWS = pa.schema([(name, pa.int64()) for name in LINKS.names])


def rotation(sample: np.ndarray, dims: int) -> np.ndarray:
    """Orthogonal axes of a sample of unit vectors, the one with the widest spread first.

    The others are mixed at random, so that blocks have even shares of a distance.
    """
    random = np.linalg.qr(np.random.default_rng(5).normal(size=(dims, dims)))[0]
    if len(sample) < 2:
        return random
    widest = np.linalg.eigh(np.cov(sample.T))[1][:, -1:]
    return np.linalg.qr(np.hstack([widest, random[:, 1:]]))[0]


def close_pairs(a: np.ndarray, b: np.ndarray, budget: float, blocks: int) -> np.ndarray:
    """Whether each pair of rotated vectors is within its share of the budget in some block."""
    found = np.zeros((len(a), len(b)), bool)
    edges = np.linspace(0, a.shape[1], min(blocks, a.shape[1]) + 1).astype(int)
    for lo, hi in zip(edges, edges[1:], strict=False):
        x, y = a[:, lo:hi].astype(np.float32), b[:, lo:hi].astype(np.float32)
        # |x - y|^2 <= share, written so that one product and one comparison do it; the slack covers rounding.
        half = x @ y.T
        half -= ((x * x).sum(1) / 2)[:, None]
        found |= half >= ((y * y).sum(1) - (budget * (hi - lo) / a.shape[1] + 1e-5)) / 2
    return found


def links_between(a: np.ndarray, b: np.ndarray, axes: np.ndarray, cosine: float, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of pairs of unit vectors with at least the given cosine."""
    found = close_pairs(a @ axes, b @ axes, 2 - 2 * cosine, blocks)
    rows, columns = np.flatnonzero(found.any(1)), np.flatnonzero(found.any(0))
    exact = np.zeros_like(found)
    exact[np.ix_(rows, columns)] = a[rows] @ b[columns].T >= cosine
    return np.nonzero(found & exact)


def tiles(left: np.ndarray, right: np.ndarray, within: bool) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Parts of both sides to compare with each other, and whether they are the same part.

    With ``within``, both sides are one range, whose parts meet once.
    """
    for i in range(0, len(left), TILE):
        for j in range(i if within else 0, len(right), TILE):
            yield left[i : i + TILE], right[j : j + TILE], within and i == j


def _lowest(x: np.ndarray, y: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that links x[i]-y[i] connect each row with."""
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, x, low[y])
        np.minimum.at(low, y, low[x])
        if (low == before).all():
            return low


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.95, blocks: int = BLOCKS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Count each vector's links and label what links connect.

    Two vectors are linked when their cosine, in double precision, is at least
    ``cosine`` (0 < ``cosine`` < 1). Returns ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id reachable by
    links, itself included) and ``kept`` (it is that id), one row per row of
    ``vectors``. Vectors that are null, empty or zero, or hold null or
    non-finite components, are linked with nothing; vectors of different
    lengths neither, nor are rows without an id. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = saved(rows.withColumn("v", F.when(finite & F.col("vec_id").isNotNull(), F.transform("v", lambda x: x + 0.0))))
    # Equal vectors count once from here on.
    classes = saved(rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("n")))
    found = [_links(classes.where(F.size("v") == dims), dims, cosine, blocks) for (dims,) in classes.select(F.size("v")).distinct().collect()]
    links = spark.createDataFrame([], LINKS)
    for part in found:
        links = links.unionByName(part)
    links = saved(links)
    components = connected_components(links.select(F.col("rep").alias("a"), F.col("low").alias("b"))).withColumnsRenamed({"node": "rep", "component": "joined"})
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    ends = classes.join(counts, "rep", "left").join(components, "rep", "left")
    ends = ends.select("v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("joined", "rep").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(ends, "v", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _links(classes: DataFrame, dims: int, cosine: float, blocks: int) -> DataFrame:
    """Per distinct vector and pair of tiles: links, copies counted, and the smallest id connected."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column("v").flatten().to_numpy().reshape(-1, dims)
            v = v / np.abs(v).max(1, keepdims=True)  # so that squares neither overflow nor vanish
            v /= np.sqrt((v * v).sum(1, keepdims=True))
            offsets = np.arange(0, v.size + 1, dims, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("rep"), batch.column("n"), pa.ListArray.from_arrays(offsets, v.ravel())], ["rep", "n", "v"])

    units = classes.select("rep", "n", "v").mapInArrow(scale, "rep long, n long, v array<double>")
    sample = np.array([row.v for row in units.orderBy(F.xxhash64("rep")).select("v").limit(ROTATION_SAMPLE).collect()])
    axes = rotation(sample, dims)
    leading = F.aggregate(F.zip_with("v", F.array(*[F.lit(float(x)) for x in axes[:, 0]]), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    units = saved(units.select("rep", "n", "v", leading.alias("at")))
    count = units.count()
    # Enough pairs of ranges for all tasks, and beyond that only what memory asks for.
    for_tasks = min(count // TILE, int(np.ceil(np.sqrt(2 * shuffle_partitions(units)))))
    ranges = max(1, for_tasks, count // max(1, min(VECTORS_PER_RANGE, NUMBERS_PER_RANGE // dims)))
    cuts = units.approxQuantile("at", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    edges = np.array([-np.inf, *sorted(set(cuts)), np.inf])
    # Ranges lie in order, so those that one may have links into are a run of them.
    reach = np.sqrt(2 - 2 * cosine) + 1e-9
    first = np.searchsorted(edges[1:], edges[:-1] - reach)
    last = np.searchsorted(edges[:-1], edges[1:] + reach, "right") - 1

    def find_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = np.searchsorted(edges[1:-1], batch.column("at").to_numpy(), "right")
            places = [pa.array(x.astype(np.int32)) for x in (home, first[home], last[home])]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("rep", "n", "v")), *places], placed.names)

    placed = T.StructType([*(units.schema[name] for name in ("rep", "n", "v")), *(T.StructField(name, T.IntegerType()) for name in ("home", "first", "last"))])
    pairs = (
        units.mapInArrow(find_ranges, placed)
        .select("rep", "n", "v", "home", F.explode(F.sequence("first", "last")).alias("other"))
        .select("rep", "n", "v", "home", F.least("home", "other").alias("one"), F.greatest("home", "other").alias("two"))
    )

    def run(key: tuple, table: pa.Table) -> pa.Table:
        one, two = (x.as_py() for x in key)
        ids, copies, at = (table.column(name).to_numpy() for name in ("rep", "n", "home"))
        data = table.column("v").combine_chunks().flatten().to_numpy().reshape(-1, dims)
        found = [LINK_ROWS.empty_table()]
        for left, right, same in tiles(np.flatnonzero(at == one), np.flatnonzero(at == two), one == two):
            x, y = (place[numbers] for place, numbers in zip((left, right), links_between(data[left], data[right], axes, cosine, blocks), strict=True))
            if same:
                x, y = x[x != y], y[x != y]
            links = np.bincount(x, copies[y], len(ids))
            if not same:
                links += np.bincount(y, copies[x], len(ids))
            some = links > 0
            found.append(pa.table([ids[some], links[some].astype(np.int64), _lowest(x, y, ids)[some]], LINK_ROWS))
        return pa.concat_tables(found)

    return pairs.groupBy("one", "two").applyInArrow(run, LINKS)
