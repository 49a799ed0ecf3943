"""Near duplicates among embeddings by nearest-neighbour descent.

Every vector keeps a short list of its closest known neighbours. Lists start
from vectors that lie close together in a few random orders and improve by
comparing neighbours of neighbours with each other. Links above the threshold
join vectors into components. A list full of links hides those beyond it, so
such a vector also keeps its closest neighbours outside its own component, and
whatever a comparison links stays linked. Rounds go on until one joins nothing
more and an audit of sampled vectors against all vectors finds enough of their
true links. Each vector is finally compared with its whole component, in
blocks, which counts all its links without listing them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.tables import written
from tidewater.session import read_table

THRESHOLD = 0.9
NEIGHBOURS = 10
ORDERS = 6
BLOCK = 256
AUDITED = 256
AUDIT_RECALL = 0.97
MAX_ROUNDS = 8

# What an entry is: one of the closest, one of the closest outside the component
# of ``a``, or a link between two components.
CLOSEST, OUTSIDE, JOINING = range(3)
_EDGES = "a long, b long, cosine double, kind int"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect all that the links of a block connect."""
    left = linked.any(axis=1)
    nodes, parents = [], []
    for start in np.flatnonzero(left):
        reached = [start] if left[start] else []
        left[start] = False
        while reached:
            parent = reached.pop()
            new = np.flatnonzero(linked[parent] & left)
            left[new] = False
            nodes.extend(new)
            parents.extend([parent] * len(new))
            reached.extend(new)
    return np.array(nodes, np.int64), np.array(parents, np.int64)


def _compared(ids: np.ndarray, roots: np.ndarray, vectors: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Columns of the entries that comparing a block with itself gives."""
    cosine = vectors @ vectors.T
    np.fill_diagonal(cosine, -2)
    count = min(NEIGHBOURS, len(ids) - 1)
    linked, other = cosine >= threshold, roots[:, None] != roots
    full = np.flatnonzero(linked.sum(axis=1) >= NEIGHBOURS)
    found = []
    for kind, rows, near in ((CLOSEST, np.arange(len(ids)), cosine),
                             (OUTSIDE, full, np.where(other[full], cosine[full], -2))):
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        value = np.take_along_axis(near, best, axis=1).ravel()
        found.append((np.repeat(rows, count)[value > -2], best.ravel()[value > -2], kind))
    found.append((*_spanning(linked & other), JOINING))
    a, b = (np.concatenate([x[i] for x in found]) for i in (0, 1))
    return [ids[a], ids[b], cosine[a, b], np.repeat([x[2] for x in found], [len(x[0]) for x in found])]


def _frame(found: list[list[np.ndarray]]) -> pd.DataFrame:
    columns = (np.concatenate(x) for x in zip(*found, strict=True))
    return pd.DataFrame(dict(zip(("a", "b", "cosine", "kind"), columns, strict=True)))


def _first_lists(nodes: DataFrame, threshold: float) -> DataFrame:
    """Neighbours within windows of several random orders."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _matrix(batch.vector)
            for order in range(ORDERS):
                planes = np.random.default_rng(order).standard_normal((vectors.shape[1], 40))
                bits = (vectors @ planes > 0) @ (1 << np.arange(40, dtype=np.int64))
                yield batch.assign(order=order, code=bits)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors = np.zeros(0, np.int64), None
        for batch in batches:
            new = _matrix(batch.vector)
            ids = np.concatenate([ids, batch.id.to_numpy()])
            vectors = new if vectors is None else np.concatenate([vectors, new])
            while len(ids) >= BLOCK:
                yield _frame([_compared(ids[:BLOCK], ids[:BLOCK], vectors[:BLOCK], threshold)])
                ids, vectors = ids[BLOCK // 2:], vectors[BLOCK // 2:]
        if len(ids) > 1:
            yield _frame([_compared(ids, ids, vectors, threshold)])

    placed = nodes.mapInPandas(place, "id long, vector array<double>, order int, code long")
    return _lists(placed.repartitionByRange("order", "code", "id").sortWithinPartitions(
        "order", "code", "id").mapInPandas(windows, _EDGES))


def _lists(edges: DataFrame) -> DataFrame:
    """Keep the closest neighbours of each vector, and every link between components."""
    entries = F.sort_array(F.array_distinct(F.collect_list(F.struct("cosine", "b"))), asc=False)
    near = edges.groupBy("a", "kind").agg(entries.alias("near")).withColumn(
        "near", F.when(F.col("kind") == JOINING, F.col("near")).otherwise(F.slice("near", 1, NEIGHBOURS)))
    return near.select("a", "kind", F.explode("near").alias("n")).select("a", "n.b", "n.cosine", "kind")


def _improved(edges: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Compare the neighbours of each vector, in both directions, with each other."""
    ahead = edges.where(F.col("kind") != JOINING)
    back = _lists(ahead.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", "kind"))
    around = ahead.union(back).select("a", F.col("b").alias("id")).distinct()
    around = around.union(nodes.select(F.col("id").alias("a"), "id"))
    local = around.join(nodes, "id").groupBy("a").agg(
        F.collect_list(F.struct("id", "root", "vector")).alias("near")).select(
        "near.id", "near.root", "near.vector")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_compared(np.asarray(ids), np.asarray(roots), np.stack(vectors), threshold)
                     for ids, roots, vectors in zip(batch.id, batch.root, batch.vector, strict=True) if len(ids) > 1]
            if found:
                yield _frame(found).drop_duplicates(["a", "b", "kind"])

    return _lists(local.mapInPandas(compare, _EDGES))


def _audited(nodes: DataFrame, threshold: float, turn: int) -> DataFrame:
    """Links of sampled vectors with all vectors: their number and one of them for each component."""
    queries = nodes.orderBy(F.xxhash64("id", F.lit(turn))).limit(AUDITED).toPandas()
    vectors = _matrix(queries.vector) if len(queries) else None

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = _matrix(batch.vector) @ vectors.T >= threshold
            linked &= batch.id.to_numpy()[:, None] != queries.id.to_numpy()
            b, a = np.nonzero(linked)
            found = pd.DataFrame({"a": queries.id.to_numpy()[a], "b": batch.id.to_numpy()[b],
                                  "root": batch.root.to_numpy()[b], "own": queries.root.to_numpy()[a]})
            found = found.groupby(["a", "root", "own"], as_index=False).agg(b=("b", "min"), links=("b", "size"))
            yield found.assign(joined=found.root == found.own)[["a", "b", "links", "joined"]]

    return nodes.mapInPandas(compare, "a long, b long, links long, joined boolean")


def _components(vectors: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``root`` of all linked vectors but the roots."""
    edges = written(_first_lists(vectors, threshold), "neighbours")
    roots = connected_components(edges.where(F.col("kind") == JOINING).select("a", "b"))
    for turn in range(MAX_ROUNDS):
        nodes = vectors.join(roots, vectors.id == roots.node, "left").select(
            "id", "vector", F.coalesce("root", "id").alias("root"))
        edges = written(_improved(edges, nodes, threshold), "neighbours")
        audited = written(_audited(nodes, threshold, turn), "audited-links")
        joining = edges.where(F.col("kind") == JOINING).select("a", "b")
        links, found = audited.agg(F.sum("links"), F.sum(F.when(F.col("joined"), F.col("links")))).first()
        settled = joining.isEmpty() and (found or 0) >= AUDIT_RECALL * (links or 0)
        missed = audited.where("NOT joined").select("a", "b")
        if not settled or found != links:
            roots = connected_components(roots.select("node", "root").union(joining).union(missed))
        if settled:
            return roots
    raise RuntimeError(f"links between vectors are still incomplete after {MAX_ROUNDS} rounds: "
                       f"the last audit found {found or 0} of {links or 0} within components")


def _placed(members: DataFrame) -> DataFrame:
    """Vectors dealt to the groups (``part, low, high``) that are compared at once."""
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    # Components of one block share a group with others, about a block of vectors in all,
    # large ones spread over pairs of blocks.
    groups = members.count() // BLOCK + 1
    shared = -1 - F.pmod(F.xxhash64("root"), F.lit(groups))
    placed = members.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).select(
        "id", "vector", "copies", "root", "block",
        F.when(F.col("blocks") > 1, F.col("root")).otherwise(shared).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return placed.select(
        "id", "vector", "copies", "root", "block", "part",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _link_counts(members: DataFrame, threshold: float) -> DataFrame:
    """Links of each vector within its component, counted in pairs of blocks."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        vectors, root, block = _matrix(rows.vector), rows.root.to_numpy(), rows.block.to_numpy()
        first, second = rows.low.iloc[0], rows.high.iloc[0]
        a, b = np.flatnonzero(block == first), np.flatnonzero(block == second)
        total = np.zeros(len(rows), np.int64)
        copies = rows.copies.to_numpy()
        for start in range(0, len(a), BLOCK):
            own = a[start:start + BLOCK]
            linked = (vectors[own] @ vectors[b].T >= threshold) & (root[own][:, None] == root[b])
            linked &= own[:, None] != b
            total[own] += linked @ copies[b]
            if first != second:
                total[b] += copies[own] @ linked
        return pd.DataFrame({"id": rows.id, "links": total})

    return _placed(members).groupBy("part", "low", "high").applyInPandas(count, "id long, links long").groupBy(
        "id").agg(F.sum("links").alias("links"))


def embedding_groups(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold`` and group them.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are
    ignored. Cosines are computed in double precision, and no pair below the
    threshold is linked. Vectors that are null, empty, zero or hold null, NaN or
    infinite components link with nothing; all others must have one length.
    Equal vectors are compared once. An empty table gives an empty result.

    Returns one row per vector: ``vec_id, n_links, component_id`` (smallest
    ``vec_id`` reachable by links) and ``kept``. Raises an error if the search
    for links does not settle.
    """
    raw = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                            F.col("embedding").cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    # A null component makes the norm null, others NaN or infinite.
    usable = raw.withColumn("norm", norm).where("norm > 0 AND norm < double('infinity')")
    unit = usable.select("vec_id", F.transform("vector", lambda x: x / F.col("norm")).alias("vector"))
    unit = written(unit.withColumn("content", F.sha2(F.to_json("vector"), 256)), "unit-vectors")
    classes = unit.groupBy("content").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    nodes = written(unit.join(classes, "content").where("vec_id = id").select(
        "id", "vector", "copies"), "distinct-vectors")
    roots = _components(nodes.select("id", "vector"), threshold)
    linked = roots.union(roots.select("root", "root").distinct())
    members = nodes.join(linked, nodes.id == linked.node).drop("node")
    counted = classes.join(_link_counts(members, threshold), "id", "left").join(
        roots, classes.id == roots.node, "left").select(
        "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
    found = unit.join(counted, "content").select("vec_id", "n_links", "component_id")
    return raw.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates in the embeddings table."""
    return embedding_groups(read_table(spark, tables_dir, "embeddings"))
