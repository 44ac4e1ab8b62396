"""Near-duplicate embeddings through an inverted multi-index.

Vectors are cut in halves, and each half has its own codebook, so that two small codebooks
span a fine grid of cells. A vector is stored in the cell of its nearest centroids and
looks for neighbours in its nearest cells, taken in the order of a multi-sequence
traversal. How many cells it visits follows from true neighbours of sampled vectors, and
where these are few, also from made-up neighbours at the least cosine of a link.
Candidates are verified by cosine in double precision.

Equal vectors are compared once. Crowded cells are compared in blocks, and each block
reports sums and one root per group of linked vectors instead of pairs.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgrove.llm.components import components
from appgrove.session import work_root


@dataclass(frozen=True)
class IndexSettings:
    """Settings of the index; the samples bound what the driver handles."""

    #: Least cosine of a link.
    similarity: float = 0.93
    #: Share of all links that the visited cells should hold, and fewest cells to visit.
    recall: float = 0.99
    least_cells: int = 4
    #: Vectors that the codebooks are fitted on, and that are compared with all others at a time.
    fitted: int = 20_000
    queries: int = 200
    #: Links to see before the number of cells is chosen, and most vectors to compare for them.
    links: int = 500
    most_queries: int = 2000
    #: Vectors per cell to aim at, and most centroids in a codebook.
    per_cell: int = 40
    most_centroids: int = 256
    #: Vectors of a crowded cell that one task compares with as many others.
    block: int = 4096


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """The vectors of a list array as rows of length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centroids.T + (centroids**2).sum(axis=1)


def _codebook(rows: np.ndarray, size: int) -> np.ndarray:
    """Centroids by Lloyd's algorithm, from evenly spread rows."""
    centroids = rows[np.linspace(0, len(rows) - 1, size).astype(int)].copy()
    for _ in range(12):
        nearest = _distances(rows, centroids).argmin(axis=1)
        for k in np.unique(nearest):
            centroids[k] = rows[nearest == k].mean(axis=0)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size; cell number i * size + j has centroid i first and j second."""

    first: np.ndarray
    second: np.ndarray

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each row's halves to the centroids."""
        cut = self.first.shape[1]
        return _distances(rows[:, :cut], self.first), _distances(rows[:, cut:], self.second)

    def grid(self, rows: np.ndarray) -> np.ndarray:
        """Each row's distances to all cells, in order."""
        a, b = self.halves(rows)
        return np.sort((a[:, :, None] + b[:, None, :]).reshape(len(rows), -1), axis=1)

    def nearest(self, rows: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        """(cell numbers, distances) of each row's nearest cells, nearest first."""
        a, b = self.halves(rows)
        by_a, by_b = np.argsort(a, axis=1, kind="stable"), np.argsort(b, axis=1, kind="stable")
        # The cell of the i-th and j-th nearest centroids has (i + 1) * (j + 1) - 1 cells before it at least.
        size = len(self.first)
        pairs = [(i, j) for i in range(min(size, cells)) for j in range(min(size, cells // (i + 1)))]
        i, j = np.array(pairs).T
        reached = np.take_along_axis(a, by_a[:, i], axis=1) + np.take_along_axis(b, by_b[:, j], axis=1)
        order = np.argsort(reached, axis=1, kind="stable")[:, :cells]
        numbers = np.take_along_axis(by_a[:, i] * size + by_b[:, j], order, axis=1)
        return numbers, np.take_along_axis(reached, order, axis=1)


def fit_index(vectors: DataFrame, settings: IndexSettings) -> MultiIndex | None:
    """An index for (id, vector), fitted on those of the smallest hashes; None without vectors."""
    sample = vectors.select("vector").orderBy(F.xxhash64("id"), "id").limit(settings.fitted).toArrow()["vector"].combine_chunks()
    if not len(sample):
        return None
    rows = unit_rows(sample)
    size = int(np.clip(np.sqrt(vectors.count() / settings.per_cell), 2, settings.most_centroids))
    cut = max(1, rows.shape[1] // 2)
    return MultiIndex(_codebook(rows[:, :cut], size), _codebook(rows[:, cut:], size))


def _linked_ranks(vectors: DataFrame, index: MultiIndex, similarity: float, chosen: pa.Table) -> Counter:
    """How many links of the chosen vectors lead to their nearest cell (0), the next one (1) and so on."""
    labels, ids = np.array(chosen["label"].to_pylist()), chosen["id"].to_numpy()
    queries = unit_rows(chosen["vector"].combine_chunks())
    a, b = index.halves(queries)
    grid = index.grid(queries)

    @F.arrow_udf("array<int>")
    def ranks(id: pa.Array, label: pa.Array, vector: pa.Array) -> pa.Array:
        rows, own = unit_rows(vector), np.array(label.to_pylist())
        linked = (rows @ queries.T >= similarity) & (own[:, None] == labels) & (id.to_numpy()[:, None] != ids)
        cell = index.nearest(rows, 1)[0][:, 0]
        found = []
        for row, query in enumerate(map(np.flatnonzero, linked)):
            reached = a[query, cell[row] // len(index.first)] + b[query, cell[row] % len(index.first)]
            found.append([int(np.searchsorted(grid[q], d - 1e-9)) for q, d in zip(query, reached, strict=True)])
        return pa.array(found, pa.list_(pa.int32()))

    counts = vectors.select(F.explode(ranks("id", "label", "vector")).alias("rank")).groupBy("rank").count().collect()
    return Counter({r["rank"]: r["count"] for r in counts})


def _made_ranks(index: MultiIndex, similarity: float, rows: np.ndarray, seed: int) -> Counter:
    """The same for one made-up neighbour of each row, at the least cosine in a random direction."""
    noise = np.random.default_rng(seed).normal(size=rows.shape)
    noise -= (noise * rows).sum(axis=1, keepdims=True) * rows
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-9)
    cell = index.nearest(similarity * rows + np.sqrt(1 - similarity**2) * noise, 1)[0][:, 0]
    a, b = index.halves(rows)
    at = np.arange(len(rows))
    reached = a[at, cell // len(index.first)] + b[at, cell % len(index.first)]
    return Counter(int(np.searchsorted(g, d - 1e-9)) for g, d in zip(index.grid(rows), reached, strict=True))


def cells_to_visit(vectors: DataFrame, index: MultiIndex, settings: IndexSettings) -> int:
    """How many cells hold the wanted share of the links of sampled vectors, found among all vectors.

    Vectors are sampled until enough links are seen. If they stay too few and not all vectors
    were sampled, made-up neighbours stand in for the missing links.
    """
    most = max(settings.queries, settings.most_queries)
    chosen = vectors.select("id", "label", "vector").orderBy(F.xxhash64("id", F.lit(1)), "id").limit(most + 1).toArrow()
    whole, chosen = len(chosen) <= most, chosen.slice(0, most)
    ranks: Counter = Counter()
    for start in range(0, len(chosen), settings.queries):
        if ranks.total() >= settings.links:
            break
        ranks += _linked_ranks(vectors, index, settings.similarity, chosen.slice(start, settings.queries))
    missing = 0 if whole else max(0, settings.links - ranks.total())
    rows = unit_rows(chosen["vector"].combine_chunks())
    for start in range(0, missing, settings.queries):
        part = np.arange(start, min(missing, start + settings.queries)) % len(rows)
        ranks += _made_ranks(index, settings.similarity, rows[part], start)
    seen = 0
    for rank, count in sorted(ranks.items()):
        seen += count
        if seen >= settings.recall * ranks.total():
            return max(settings.least_cells, rank + 1)
    return settings.least_cells


def _roots(linked: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id of the group of each row and column that ``linked`` joins."""
    far = np.iinfo(np.int64).max
    rows, columns = ids, others
    while True:
        new = np.minimum(rows, np.where(linked, columns, far).min(axis=1, initial=far))
        columns = np.minimum(columns, np.where(linked, new[:, None], far).min(axis=0, initial=far))
        if (new == rows).all():
            return rows, columns
        rows = new


def _compare(index: MultiIndex, similarity: float):
    """Compares the visitors of a cell with its own vectors: links found, and a root for each."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        visits = table["visits"].to_numpy()
        seekers, own = table.filter(pa.array(visits)), table.filter(pa.array(~visits))
        out = []
        if len(seekers) and len(own):
            members, member_ids = unit_rows(own["vector"].combine_chunks()), own["id"].to_numpy()
            reach = index.halves(members)
            for start in range(0, len(seekers), 1024):
                part = seekers.slice(start, 1024)
                rows, ids = unit_rows(part["vector"].combine_chunks()), part["id"].to_numpy()
                linked = (rows @ members.T >= similarity) & (ids[:, None] != member_ids)
                at, to = linked.any(axis=1), linked.any(axis=0)
                if not at.any():
                    continue
                linked = linked[np.ix_(at, to)]
                roots = _roots(linked, ids[at], member_ids[to])
                # The member finds the same link itself if it visits the seeker's cell.
                home = part["home"].to_numpy()[at]
                away = reach[0][to][:, home // len(index.first)] + reach[1][to][:, home % len(index.first)]
                alone = linked & (away.T > own["limit"].to_numpy()[to] + 1e-9)
                out.append((ids[at], linked @ own["copies"].to_numpy()[to], roots[0]))
                out.append((member_ids[to], part["copies"].to_numpy()[at] @ alone, roots[1]))
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("id", "links", "root"), columns, strict=True)))

    return compare


def find_links(vectors: DataFrame, index: MultiIndex, cells: int, settings: IndexSettings) -> DataFrame:
    """(id, links, root) rows of (id, label, vector, copies): links to be summed by id, roots linked to ids."""

    @F.arrow_udf("cells array<int>, limit double")
    def visited(vector: pa.Array) -> pa.Array:
        numbers, reached = index.nearest(unit_rows(vector), cells)
        bounds = pa.array(np.arange(len(numbers) + 1) * numbers.shape[1], pa.int32())
        lists = pa.ListArray.from_arrays(bounds, pa.array(numbers.ravel(), pa.int32()))
        return pa.StructArray.from_arrays([lists, pa.array(reached[:, -1])], ["cells", "limit"])

    placed = vectors.withColumn("v", visited("vector")).select(
        "id", "label", "vector", "copies", "v.cells", "v.limit", F.get("v.cells", F.lit(0)).alias("home")
    )
    placed = placed.checkpoint()
    blocks = placed.groupBy("label", F.col("home").alias("cell")).agg(F.ceil(F.count(F.lit(1)) / settings.block).cast("int").alias("blocks"))
    columns = ["id", "label", "vector", "copies", "limit", "home"]
    own = placed.select(*columns, F.col("home").alias("cell"), F.lit(False).alias("visits"))
    seeking = placed.select(*columns, F.explode("cells").alias("cell"), F.lit(True).alias("visits"))
    rows = own.unionAll(seeking).join(blocks, ["label", "cell"])
    mine = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    rows = rows.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumn("block", F.when(F.col("visits"), F.struct("mine", "other")).otherwise(F.struct(F.col("other").alias("mine"), F.col("mine").alias("other"))))
    grouped = rows.select("*", F.col("block.mine").alias("seekers"), F.col("block.other").alias("members")).drop("block", "mine", "other", "blocks")
    compare = _compare(index, settings.similarity)
    return grouped.groupBy("label", "cell", "seekers", "members").applyInArrow(compare, "id bigint, links bigint, root bigint")


def near_duplicate_vectors(embeddings: DataFrame, settings: IndexSettings | None = None) -> DataFrame:
    """Per row: vec_id, n_links, component_id and kept, for embeddings (vec_id, embedding, label).

    Vectors are linked when their labels are equal and their cosine is at least
    ``similarity``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id that links reach, and the vector that bears
    it is kept. Rows with a null id or label link with nothing, nor do vectors that are
    null, empty, zero or have null or non-finite parts. All vectors must have one length;
    ids should differ.
    """
    settings = settings or IndexSettings()
    work_root(embeddings.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = (
        embeddings.where(usable)
        .groupBy("label", F.col("embedding").alias("vector"))
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .checkpoint()
    )
    result = distinct.select("label", F.col("vector").alias("embedding"), "id", "copies", F.lit(0).alias("links"), F.col("id").alias("component"))
    index = fit_index(distinct, settings)
    if index is not None:
        found = find_links(distinct, index, cells_to_visit(distinct, index, settings), settings).checkpoint()
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
        result = result.drop("links", "component").join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    rows = embeddings.select("vec_id", "embedding", "label", F.coalesce(usable, F.lit(False)).alias("usable"))
    joined = rows.join(result.withColumn("usable", F.lit(True)), ["label", "embedding", "usable"], "left")
    component = F.coalesce("component", "id", "vec_id")
    return joined.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
