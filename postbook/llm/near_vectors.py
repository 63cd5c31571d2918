"""Near-duplicate embeddings by NN-descent on a neighbour graph.

Each distinct vector keeps a short list of its nearest neighbours.  Lists start from blocks
of vectors that random hyperplanes put next to each other, and improve by comparing the
neighbours of each vector with one another, since neighbours of neighbours are likely
neighbours.  Every link met on the way joins components, whether or not it stays on a list,
and each list also keeps the nearest vectors outside its own component, so that a tight group
still finds the groups around it.  A list that holds nothing but links is saturated: it may have
cut off more of them, so it doubles in every round.

After each round a sample of fixed size is compared with all vectors, which shows how many
links the descent has missed, each group of linked vectors counting once whatever its
size.  While these are too many, the descent goes on, with new blocks to start from.

Links within a component are then counted exactly
without listing them: two vectors close to the component's centre are within the threshold
of each other by the triangle inequality for angles, so only the others are compared, in
blocks.  A large group of copies thus costs as much as its number of members.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from postbook.llm.components import connected_components
from postbook.session import Scratch, checkpoint_root

NEIGHBOURS = 10
ORDERINGS = 4
BLOCK = 256
ROUNDS = 12  # most rounds of descent
RECALL = 0.995  # share of the audited links at which the descent ends
AUDITED = 2048  # vectors compared with all others after each round

_FOUND = "id long, near long, cosine float"  # the cosine is NaN where a row only joins components


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of equally long lists."""
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _groups(batches: Iterator[pa.RecordBatch], keys: int, most: int) -> Iterator[pa.RecordBatch]:
    """Split rows, sorted by their first `keys` columns, into groups of equal keys; a group of
    more than `most` rows may come in several parts."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        values = np.column_stack([np.asarray(batch.column(i)) for i in range(keys)])
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        starts = [0, *cuts.tolist()]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)
        held = batch.slice(starts[-1])
        while len(held) > most:
            yield held.slice(0, most)
            held = held.slice(most)
    if held is not None and len(held):
        yield held


def _in_batches(rows: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Gather many small results into record batches of a useful size."""
    held: list[tuple[np.ndarray, ...]] = []
    for row in rows:
        held.append(row)
        if len(held) >= 2000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names)


def _connected(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of a table of links, the first row that links connect it with, or -1."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for first in np.flatnonzero(linked.any(axis=1)):
        new = np.array([first]) if rows[first] < 0 else np.array([], int)
        while len(new):
            rows[new] = first
            reached = np.flatnonzero(linked[new].any(axis=0) & (columns < 0))
            columns[reached] = first
            new = np.flatnonzero(linked[:, reached].any(axis=1) & (rows < 0))
    return rows, columns


def _joined(ids: np.ndarray, cosines: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """Rows that join the vectors of a block which its links connect, one for each vector at most."""
    linked = cosines >= similarity
    np.fill_diagonal(linked, True)  # else the two of a lone pair would not meet
    first, _ = _connected(linked)
    others = np.flatnonzero((first >= 0) & (first != np.arange(len(ids))))
    return ids[others], ids[first[others]], np.full(len(others), np.nan, np.float32)


def _first_lists(nodes: DataFrame, size: int, similarity: float, seed: int) -> DataFrame:
    """Compare vectors with those that random hyperplanes put near them, in blocks of fixed size."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.Generator(np.random.PCG64(seed)).normal(size=(ORDERINGS, size, 40))
        for batch in batches:
            vectors = _matrix(batch.column(1))
            for ordering in range(ORDERINGS):
                sides = vectors @ planes[ordering] > 0
                walk = np.bitwise_xor.accumulate(sides.astype(np.int64), axis=1)  # neighbours in Gray code differ in one side
                order = walk @ (1 << np.arange(39, -1, -1)) + (ordering << 40)
                yield pa.RecordBatch.from_arrays([pa.array(order), batch.column(0), batch.column(1)], ["place", "id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                ids, vectors = np.asarray(part.column(1)), _matrix(part.column(2))
                if len(ids) < 2:
                    continue
                cosines = vectors @ vectors.T
                np.fill_diagonal(cosines, -2)
                best = np.argpartition(-cosines, min(NEIGHBOURS, len(ids) - 1) - 1, axis=1)[:, : min(NEIGHBOURS, len(ids) - 1)]
                values = np.take_along_axis(cosines, best, axis=1)
                listed = np.repeat(ids, best.shape[1]), ids[best.ravel()], values.ravel().astype(np.float32)
                columns = [np.concatenate(c) for c in zip(listed, _joined(ids, cosines, similarity))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "near", "cosine"])

    placed = nodes.select("id", "vector").mapInArrow(place, nodes.select(F.lit(0).cast("long").alias("place"), "id", "vector").schema)
    return placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").mapInArrow(compare, _FOUND)


def _lists(found: DataFrame, component: DataFrame, similarity: float, most: int) -> DataFrame:
    """The nearest distinct neighbours of each vector, and the nearest outside its component.

    A list of links alone may hold up to `most` neighbours."""
    other = component.select(F.col("id").alias("near"), F.col("component").alias("other"))
    placed = found.join(component, "id", "left").join(other, "near", "left").select(
        "id", F.coalesce("component", "id").alias("component"), "near", "cosine", F.coalesce("other", "near").alias("other"))
    ordered = F.sort_array(F.collect_set(F.struct("cosine", "near", F.expr("component != other").alias("outside"))), asc=False)
    saturated = lambda entries: F.coalesce(F.try_element_at(entries, F.lit(NEIGHBOURS))["cosine"] >= similarity, F.lit(False))
    first = lambda entries: F.slice(entries, 1, F.when(saturated(entries), most).otherwise(NEIGHBOURS))
    return placed.groupBy("id", "component").agg(ordered.alias("all")).select(
        "id", "component", first(F.col("all")).alias("nearest"), first(F.filter("all", lambda n: n["outside"])).alias("outside")
    ).withColumn("list", F.array_union("nearest", "outside"))


def _better_neighbours(nodes: DataFrame, lists: DataFrame, similarity: float, round_number: int) -> DataFrame:
    """Compare the neighbours of each vector, in either direction, with one another, and
    return those pairs that belong on a list and are not on it yet.

    A vector on very many lists has its neighbours compared in parts, dealt anew in every round."""
    edges = lists.select("id", F.explode("list.near").alias("near"))
    around = edges.select(F.col("id").alias("hub"), F.col("near").alias("id")).union(
        edges.select(F.col("near").alias("hub"), "id")).distinct()
    worst = lambda entries: F.when(F.size(entries) < NEIGHBOURS, -1.0).otherwise(F.try_element_at(entries, F.lit(-1))["cosine"])
    known = lists.select("id", worst("nearest").alias("worst"), F.col("list.near").alias("known"), "component", worst("outside").alias("worst_outside"))
    members = around.join(nodes.select("id", "vector").join(known, "id"), "id").select(
        "hub", "id", "worst", "known", "vector", "component", "worst_outside")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> Iterator[tuple[np.ndarray, ...]]:
            for group in _groups(batches, 1, 16 * NEIGHBOURS):
                ids, vectors = np.asarray(group.column(1)), _matrix(group.column(4))
                cosines = vectors @ vectors.T
                np.fill_diagonal(cosines, -2)
                components = np.asarray(group.column(5))
                outside = components[:, None] != components
                if (outside & (cosines >= similarity)).any():
                    yield _joined(ids, cosines, similarity)
                worst, worst_outside = (np.asarray(group.column(i), np.float64)[:, None] + 1e-6 for i in (2, 6))
                better = (cosines > worst) | outside & (cosines > worst_outside)
                if not better.any():
                    continue
                lengths = np.asarray(group.column(3).value_lengths())
                owners = np.repeat(np.arange(len(ids)), lengths)
                known_pairs = np.asarray(group.column(3).flatten()), ids[owners]
                places = {key: i for i, key in enumerate(ids.tolist())}
                for near, owner in zip(known_pairs[0].tolist(), owners.tolist()):
                    if near in places:
                        better[owner, places[near]] = False
                rows, columns = np.nonzero(better)
                values = cosines[rows, columns]
                yield ids[rows], ids[columns], values.astype(np.float32)

        yield from _in_batches(pairs(), ["id", "near", "cosine"])

    deal = F.xxhash64("id", F.lit(round_number))
    return members.repartition("hub").sortWithinPartitions("hub", deal).mapInArrow(compare, _FOUND)


def _compare_with_all(nodes: DataFrame, component: DataFrame, part: int, parts: int, similarity: float) -> DataFrame:
    """Compare one of `parts` random parts of the vectors with all vectors.

    Returns rows with `near` that join components (id, near), and rows without it that say how
    many links a vector of the part has and how many of them lie within its component.
    """
    placed = nodes.join(component, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "vector")
    chosen = placed.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow().sort_by("id").combine_chunks()
    ids, groups = (chosen.column(i).to_numpy() for i in (0, 1))
    vectors = _matrix(chosen.column(2).combine_chunks()) if len(ids) else np.zeros((0, 1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, within, held = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), groups.copy()

        def joined() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for start in range(0, len(batch) if len(ids) else 0, 512):
                    rows = batch.slice(start, 512)
                    own, theirs = np.asarray(rows.column(0)), np.asarray(rows.column(1))
                    linked = _matrix(rows.column(2)) @ vectors.T >= similarity
                    places = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
                    same = np.flatnonzero(ids[places] == own)
                    linked[same, places[same]] = False
                    row, column = np.nonzero(linked)
                    inside = theirs[row] == groups[column]
                    links[:] += np.bincount(column, minlength=len(ids))
                    within[:] += np.bincount(column[inside], minlength=len(ids))
                    if inside.all():
                        continue
                    linked[row[inside], column[inside]] = False
                    first, reached = _connected(linked)
                    row, column = np.flatnonzero(first >= 0), np.flatnonzero(reached >= 0)
                    name = np.zeros(len(own), np.int64)
                    name[reached[column]] = held[column]
                    yield theirs[row], name[first[row]]
                    new = column[name[reached[column]] != held[column]]
                    yield held[new], name[reached[new]]
                    held[new] = name[reached[new]]

        for batch in _in_batches(joined(), ["id", "near"]):
            none = pa.nulls(len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, none, none], ["id", "near", "links", "within"])
        seen = np.flatnonzero(links)
        columns = [pa.array(ids[seen]), pa.nulls(len(seen), pa.int64()), pa.array(links[seen]), pa.array(within[seen])]
        yield pa.RecordBatch.from_arrays(columns, ["id", "near", "links", "within"])

    return placed.mapInArrow(compare, "id long, near long, links long, within long")


def _recall(compared: DataFrame) -> np.ndarray:
    """For how many groups the compared vectors stand, and in how many of them links lay within a component before.

    A vector with n links stands for 1 / (n + 1) of a group, so a large group weighs no more than a pair.
    """
    weight = 1 / (F.col("links") + 1)
    sums = compared.where("near IS NULL").agg(F.sum(weight), F.sum(weight * F.col("within") / F.col("links"))).first()
    return np.array([value or 0.0 for value in sums])


def _components(nodes: DataFrame, size: int, similarity: float, scratch: Scratch, exact: bool) -> DataFrame:
    """Components (id, component) of the vectors of one length that link with others."""
    parts = max(1, math.ceil(nodes.count() / AUDITED))
    component = nodes.sparkSession.createDataFrame([], "id long, component long")

    def join(pairs: DataFrame) -> DataFrame:
        known = component.select(F.col("id").alias("a"), F.col("component").alias("b"))
        return scratch.save(connected_components(known.union(pairs.select("id", "near")), scratch))

    found = None
    for number in range(parts if exact else ROUNDS):
        if not exact:
            new = _first_lists(nodes, size, similarity, number) if number % 3 == 0 else None
            if found is not None:
                lists = scratch.save(_lists(found.where("NOT isnan(cosine)"), component, similarity, NEIGHBOURS << min(number, 3)))
                better = _better_neighbours(nodes, lists, similarity, number)
                new = better if new is None else new.union(better)
            new = scratch.save(new)
            kept = new if found is None else lists.select("id", F.explode("list").alias("n")).select("id", "n.near", "n.cosine").union(new)
            found = kept
            component = join(new.where("isnan(cosine)"))
        compared = scratch.save(_compare_with_all(nodes, component, number % parts, parts, similarity))
        component = join(compared.where("near IS NOT NULL"))
        groups, complete = _recall(compared)
        if not exact and number and complete >= RECALL * groups:
            break
    return component


def _angle(vector: str, centre: str) -> Column:
    """Angle between two columns of vectors, in radians."""

    def dot(a: str, b: str) -> Column:
        products = F.zip_with(F.col(a), F.col(b), lambda x, y: x.cast("double") * y.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)

    cosine = dot(vector, centre) / F.sqrt(dot(vector, vector) * dot(centre, centre))
    return F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0)))


def _link_counts(nodes: DataFrame, component: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """For each vector of a component, how many vectors (copies included, itself too) it links with."""
    members = scratch.save(nodes.join(component, "id"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    unit = F.transform("vector", lambda x: x.cast("double") / norm)
    sums = members.select("component", F.posexplode(unit)).groupBy("component", "pos").agg(F.sum("col").alias("sum"))
    centres = scratch.save(sums.groupBy("component").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "sum"))), lambda x: x["sum"]).alias("centre")))
    close = math.acos(similarity) / 2 - 1e-6
    members = scratch.save(
        members.join(centres, "component").withColumn("core", _angle("vector", "centre") <= close).drop("centre"))
    sizes = scratch.save(members.groupBy("component").agg(
        F.sum(F.when(F.col("core"), F.col("copies")).otherwise(0)).alias("core_copies"),
        F.ceil(F.count("*") / 512).cast("int").alias("blocks"),
        F.ceil(F.count_if(~F.col("core")) / 512).cast("int").alias("outer_blocks"),
    ))
    sized = members.join(sizes, "component")
    certain = sized.select("id", F.when(F.col("core"), F.col("core_copies")).otherwise(F.lit(0)).alias("links"))

    # Each block of vectors away from the centre meets each block of the component once.
    open_members = sized.where("outer_blocks > 0")
    place = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    columns = ["component", "outer_block", "block", "outer", "id", "copies", "core", "vector"]
    outer = open_members.where(~F.col("core")).select("*", place("outer_blocks").alias("outer_block"), every("blocks").alias("block"), F.lit(True).alias("outer"))
    inner = open_members.select("*", place("blocks").alias("block"), every("outer_blocks").alias("outer_block"), F.lit(False).alias("outer"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts() -> Iterator[tuple[np.ndarray, ...]]:
            for group in _groups(batches, 3, 1 << 30):
                side = np.array(group.column(3).to_pylist(), bool)
                ids, copies = np.asarray(group.column(4)), np.asarray(group.column(5))
                core, vectors = np.array(group.column(6).to_pylist(), bool), _matrix(group.column(7))
                linked = vectors[side] @ vectors[~side].T >= similarity
                linked |= ids[side][:, None] == ids[~side]
                yield ids[side], linked @ copies[~side]
                yield ids[~side][core[~side]], copies[side] @ linked[:, core[~side]]

        yield from _in_batches(counts(), ["id", "links"])

    compared = (
        outer.select(columns).union(inner.select(columns)).repartition("component", "outer_block", "block")
        .sortWithinPartitions("component", "outer_block", "block").mapInArrow(compare, "id long, links long")
    )
    return certain.union(compared).groupBy("id").agg(F.sum("links").alias("links"))


def near_vectors(vectors: DataFrame, similarity: float = 0.9, exact: bool = False) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least `similarity`.

    `vectors` has vec_id (long) and embedding (array of floats or doubles); other columns are
    ignored.  Returns one row per row of `vectors`: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable over links, itself included) and kept
    (vec_id = component_id).  Vectors that are null, empty, zero, or hold null or non-finite
    components link with nothing, nor do rows without a vec_id.  Vectors link only with those of
    their own length.  Rows that repeat a vector are linked with each other.

    A few links between components may be missed; with `exact`, every vector is compared with all
    others instead, at a cost that grows with the square of their number.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    with Scratch(spark, "near-vectors") as scratch:
        rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        sound = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        nodes = scratch.save(sound.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
        component = spark.createDataFrame([], "id long, component long")
        for size, in nodes.select(F.size("vector")).distinct().collect():
            component = component.union(_components(nodes.where(F.size("vector") == size), size, similarity, scratch, exact))
        counts = _link_counts(nodes, component, similarity, scratch)
        classes = scratch.save(
            nodes.join(component, "id", "left").join(counts, "id", "left")
            .select("vector", F.coalesce("component", "id").alias("component"), (F.coalesce("links", "copies") - 1).alias("n_links")))
        result = rows.join(classes, "vector", "left").select(
            "vec_id", F.when(F.col("vec_id").isNotNull(), F.col("n_links")).alias("n_links"),
            F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"))
        return result.select(
            "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
            F.coalesce(F.expr("vec_id = component_id"), F.lit(False)).alias("kept")).checkpoint()
