"""Approximate nearest neighbours: a graph built by NN-descent and greedy search in it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize

SHARD = 4096  # vectors in a graph
LINKS = 24  # neighbours kept while building
DEGREE = 48  # links followed in a search, both directions together
PLANES = 1  # random planes that cut a shard into cells for the first links
OFFERS = 6  # better neighbours that a meeting of two lists may offer to each member
ROUNDS = 2
BEAM = 192
QUERY_BLOCK = 8192
TAKE = 20


def usable(vector: str):
    """Whether a vector is neither null nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _groups(batches, keys: list[str]):
    """Tables of all rows with equal keys, from batches that are sorted by them."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if not rows.num_rows:
            continue
        if waiting is not None:
            rows = pa.concat_tables([waiting, rows])
        values = [rows[k].to_numpy() for k in keys]
        new = np.zeros(rows.num_rows, bool)
        for v in values:
            new[1:] |= v[1:] != v[:-1]
        cuts = [0, *np.flatnonzero(new).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield rows.slice(a, b - a)
        waiting = rows.slice(cuts[-1])
    if waiting is not None:
        yield waiting


def _best_pairs(members: np.ndarray, vectors: np.ndarray, most: int) -> pa.RecordBatch:
    """The ``most`` nearest others of every member, as links."""
    most = min(most, len(members) - 1)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argpartition(-scores, most - 1, axis=1)[:, :most] if most > 0 else np.zeros((len(members), 0), int)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.repeat(members, max(most, 0))),
            pa.array(members[best].ravel()),
            pa.array(np.take_along_axis(scores, best, axis=1).ravel().astype(np.float32)),
        ],
        names=["a", "b", "near"],
    )


def _nearest(links: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest distinct neighbours of every node."""
    line = Window.partitionBy("a").orderBy(F.desc("near"), "b")
    links = links.groupBy("a", "b").agg(F.max("near").alias("near"))
    return links.withColumn("place", F.row_number().over(line)).where(F.col("place") <= most).drop("place")


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``, ``near``) between near nodes of the same shard, by NN-descent.

    ``nodes`` has ``shard``, ``node`` and ``vector``.  Random planes cut each shard into
    cells, whose members are linked first.  Then, in every round, each node introduces
    its neighbours to each other: a join brings the vectors of all that a node links to
    or is linked from together, and the best new pairs replace worse links.
    """
    width = len(nodes.select("vector").first()[0])
    planes = np.random.default_rng(5).normal(size=(PLANES, width))

    def cell(plane):
        weights = F.array(*[F.lit(float(w)) for w in plane])
        products = F.zip_with("vector", weights, lambda x, y: x * y)
        return (F.aggregate(products, F.lit(0.0), lambda x, y: x + y) > 0).cast("int")

    def link_cell(batches):
        for rows in _groups(batches, ["shard", "cell"]):
            yield _best_pairs(rows["node"].to_numpy(), _matrix(rows["vector"]), LINKS)

    def introduce(batches):
        for rows in _groups(batches, ["pivot"]):
            yield _best_pairs(rows["member"].to_numpy(), _matrix(rows["vector"]), OFFERS)

    schema = "a long, b long, near float"
    cells = nodes.withColumn("cell", sum(cell(p) * 2**k for k, p in enumerate(planes)))
    cells = cells.repartition("shard", "cell").sortWithinPartitions("shard", "cell")
    links = materialize(_nearest(cells.mapInArrow(link_cell, schema), LINKS))
    vectors = nodes.select(F.col("node").alias("member"), "vector")
    for _ in range(ROUNDS):
        known = links.select(F.col("a").alias("pivot"), F.col("b").alias("member"))
        known = known.union(links.select("b", "a")).distinct()
        met = known.join(vectors, "member").repartition("pivot").sortWithinPartitions("pivot")
        links = materialize(_nearest(links.union(met.mapInArrow(introduce, schema)), LINKS))
    return links


def greedy_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, take: int) -> np.ndarray:
    """Places of the ``take`` nearest vectors found for every query, nearest first.

    Each search keeps the BEAM best vectors seen and follows the links of the best ones
    not followed yet, until all of them are.  ``links`` has one row for each vector.
    """
    count, beam = len(queries), max(BEAM, take)
    rows = np.arange(count)[:, None]
    seen = np.zeros((count, len(vectors)), bool)
    fresh = np.broadcast_to(np.unique(np.linspace(0, len(vectors) - 1, 48).astype(int)), (count, min(48, len(vectors))))
    best = np.zeros((count, beam), np.int64)
    scores, followed = np.full((count, beam), -np.inf, np.float32), np.ones((count, beam), bool)
    while True:
        fresh = np.sort(fresh, axis=1)
        known = seen[rows, fresh]
        known[:, 1:] |= fresh[:, 1:] == fresh[:, :-1]
        seen[rows, fresh] = True
        near = np.matmul(vectors[fresh], queries[:, :, None])[:, :, 0]
        near[known] = -np.inf
        best = np.concatenate([best, fresh], axis=1)
        scores = np.concatenate([scores, near], axis=1)
        followed = np.concatenate([followed, known], axis=1)
        top = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        best, scores, followed = best[rows, top], scores[rows, top], followed[rows, top]
        open_ = np.where(followed, -np.inf, scores)
        going = np.argpartition(-open_, 3, axis=1)[:, :4]
        if not np.isfinite(open_[rows, going]).any():
            break
        followed[rows, going] = True
        fresh = links[best[rows, going]].reshape(count, -1)
    order = np.argsort(-scores, axis=1, kind="stable")[:, :take]
    return np.where(np.isfinite(scores[rows, order]), best[rows, order], -1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, vector: str = "embedding", id_column: str = "vec_id", take: int = TAKE
) -> DataFrame:
    """The nearest rows of ``vectors`` by inner product for every row of ``queries``.

    Both have the id and the vector; a row isn't a candidate for a query with its own id.
    Returns (``query_id``, ``rank``, ``vec_id``, ``score``), nearest first, ties to the
    smaller id, with scores in double precision.  Unusable vectors (null, zero, or with a
    null or non-finite component) take no part.

    Equal vectors are one node with their smallest ids, so a common vector costs no more
    than a rare one.  Nodes are dealt to shards of about SHARD; each has its own graph,
    and blocks of queries search every shard.  A further component makes all nodes
    equally long, so that near ones in the graph also have large inner products.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector")).where(usable("vector") & F.col("id").isNotNull())
    first = Window.partitionBy("vector").orderBy("id")
    ids = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= take + 1)
    nodes = ids.groupBy("vector").agg(F.min("id").alias("node"), F.collect_set("id").alias("ids"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    nodes = materialize(nodes.withColumn("square", square))
    count, longest = nodes.agg(F.count("*"), F.max("square")).first()
    asked = queries.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector")).where(usable("vector") & F.col("id").isNotNull())
    result = "query_id long, node long, score double"
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shards, blocks = -(-count // SHARD), -(-asked.count() // QUERY_BLOCK)
    rest = F.sqrt(F.greatest(F.lit(longest) - F.col("square"), F.lit(0.0)))
    lifted = nodes.select(
        F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"),
        "node",
        F.concat(F.col("vector").cast("array<float>"), F.array(rest.cast("float"))).alias("vector"),
    )
    links = neighbour_graph(lifted)
    both = _nearest(links.union(links.select("b", "a", "near")), DEGREE).groupBy("a").agg(F.collect_list("b").alias("links"))
    graph = nodes.join(both, nodes["node"] == both["a"], "left").select(
        F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"), "node", "vector", "links"
    )
    graph = graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks - 1, 0)))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(graph: pa.Table, asked: pa.Table) -> pa.Table:
        names, found = graph["node"].to_numpy() if graph.num_rows else [], []
        if graph.num_rows and asked.num_rows:
            exact, questions = _matrix(graph["vector"]).astype(np.float64), _matrix(asked["vector"]).astype(np.float64)
            order = np.argsort(names)
            linked = graph["links"].combine_chunks()
            sizes = np.nan_to_num(linked.value_lengths().to_numpy(zero_copy_only=False)).astype(int)
            table = np.repeat(np.arange(len(names))[:, None], DEGREE, axis=1)
            owner = np.repeat(np.arange(len(names)), sizes)
            column = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            table[owner, column] = order[np.searchsorted(names[order], linked.flatten().to_numpy())]
            light = exact.astype(np.float32)
            for at in range(0, len(questions), 1024):
                block = questions[at : at + 1024]
                best = greedy_search(light, table, block.astype(np.float32), take + 1)
                row, column = np.nonzero(best >= 0)
                hit = best[row, column]
                scores = np.einsum("ij,ij->i", block[row], exact[hit])
                found.append((asked["id"].to_numpy()[at + row], names[hit], scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "node", "score"), columns)))

    found = graph.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    listed = found.join(nodes.select("node", "ids"), "node").select("query_id", "score", F.explode("ids").alias("vec_id"))
    ranked = listed.where("vec_id <> query_id").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= take).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
