"""Find groups of near-duplicate documents with an inverted MinHash index.

1. A document's set of word shingles gives a signature of ``COORDINATES``
   minima.  Documents with equal sets form one class; only classes go on.
2. Classes are posted under their coordinate-value pairs.  Two signatures
   that agree in ``matches`` of ``COORDINATES`` places must share one of the
   first ``COORDINATES - matches + 1`` (the prefix) in any order that is the
   same for all, so only those are posted.  Common pairs come last in that
   order: a passage that many documents quote makes no list of unrelated
   texts, unless it is most of each.  Each posting list is merged counting agreements, skipping pairs
   that are already connected, and gives the links of a spanning forest.
3. Inside each connected group the full shingle sets are compared, again
   skipping pairs already connected, so every link left out joins documents
   that are in one component anyway.

Lists and groups beyond a size limit are split into blocks that are compared
apart, each together with a few members that all blocks of the group receive.
Near copies are nearly all connected by then.  Only members outside a group's
largest component are compared with the whole group, block by block.  So the
work on a group of near copies grows with its size, no task holds more than
two blocks, and nothing is capped.

``matches`` follows from the similarity asked for, so that a pair at exactly
that similarity misses step 2 with a probability below 4 in a million (at 0.8
fewer than 14 agreements of 32, at 0.85 fewer than 17), and less often above it.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bondlab.llm.array_store import SortedArrays, store_sorted
from bondlab.llm.components import connected_components
from bondlab.llm.grouped_batches import group_bounds, whole_groups
from bondlab.llm.words import hash_words, mix, slices, windows
from bondlab.operators.joins import join_bounded
from bondlab.session import materialize

COORDINATES = 32
MOST_MATCHES = 17            # more would post less, but miss more of the close copies
MISSED = 4e-6                # probability that a pair on the threshold is no candidate
LIST_BLOCK = 1024            # members of a list or group that one block holds
SET_BLOCK_BYTES = 32 << 20   # shingle sets that one block holds
HUB_SHARE = 8                # every block also gets members of the whole group, an eighth of a block
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(
    1, 2**62, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLOCKED = ["grp", "cell"]    # rows that are compared in one task


def least_matches(similarity: float) -> int:
    """Agreements that make a pair a candidate: the most that keep to ``MISSED``."""
    missed = 0.0
    for n in range(MOST_MATCHES):
        missed += comb(COORDINATES, n) * similarity**n * (1 - similarity)**(COORDINATES - n)
        if missed > MISSED:
            return n
    return MOST_MATCHES


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row, and the row bounds."""
    keys, rows = windows(hash_words(column), size)
    sets = [np.unique(keys[a:b]) for a, b in zip(rows[:-1], rows[1:])]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return (np.concatenate(sets) if sets else keys), bounds


def _signatures(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Minimum of every hash function per row; rows must not be empty."""
    out = np.empty((len(bounds) - 1, COORDINATES), np.uint32)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = np.minimum.reduceat(((keys * factor) >> np.uint64(32)).astype(np.uint32), bounds[:-1])
    return out


def sign(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, and its signature."""

    def run(batches):
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                keys, bounds = shingle_sets(batch["text"][lo:hi], shingle_words)
                sizes = np.diff(bounds)
                full = sizes > 0
                own = np.append(bounds[:-1][full], bounds[-1])
                digest = np.zeros((2, hi - lo), np.int64)
                signature = np.full(hi - lo, None, object)
                if full.any():
                    digest[0, full] = np.add.reduceat(mix(keys), own[:-1]).view(np.int64)
                    digest[1, full] = np.add.reduceat(mix(keys ^ _FACTORS[0]), own[:-1]).view(np.int64)
                    signature[full] = [s.tobytes() for s in _signatures(keys, own)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][lo:hi], pa.array(sizes, pa.int64()), pa.array(digest[0]),
                     pa.array(digest[1]), pa.array(signature, pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def _value_keys(signatures: pa.Array) -> np.ndarray:
    """One key for every coordinate-value pair, a row for each signature."""
    values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return mix((values.astype(np.uint64) | np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)).ravel()).reshape(
        values.shape)


def _common_values(classes: DataFrame) -> SortedArrays | None:
    """How many classes have a coordinate-value pair, for pairs of more than a block."""

    def run(batches):
        for batch in batches:
            keys, n = np.unique(_value_keys(batch["signature"]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    counted = classes.select("signature").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    common = materialize(counted.where(F.col("n") > LIST_BLOCK), "common-values")
    rows = common.count()
    return store_sorted(common, "common-values", rows) if rows else None


def _post(classes: DataFrame, matches: int, common: SortedArrays | None) -> DataFrame:
    """One row per class and coordinate of its prefix; ``brief`` holds one byte
    of every coordinate, enough to count agreements (a chance agreement adds a
    candidate, it never hides one)."""

    def run(batches):
        prefix = COORDINATES - matches + 1
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            keys = _value_keys(batch["signature"])
            if common is not None:
                counts = common.find(keys.ravel())[1][0].reshape(keys.shape)
                keys = np.take_along_axis(keys, np.argsort(counts, axis=1, kind="stable"), axis=1)
            brief = [np.frombuffer(s, np.uint32).astype(np.uint8).tobytes() for s in batch["signature"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[:, :prefix].ravel().view(np.int64)), pa.array(np.repeat(np.asarray(batch["id"]), prefix)),
                 pa.array(np.repeat(np.array(brief, object), prefix), pa.binary())],
                names=["grp", "id", "brief"])

    return classes.select("id", "signature").mapInArrow(run, "grp long, id long, brief binary")


def first_cells(members: DataFrame, large: DataFrame, bound_rows: int) -> DataFrame:
    """Add ``cells``, the blocks that each member goes to: its own, or all of
    its group for the few that connect the blocks.  ``large`` has the number
    of ``blocks`` of groups with more than one."""
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    everywhere = F.pmod(F.hash("id"), blocks * HUB_SHARE) == 0
    cells = F.when(everywhere, F.sequence(F.lit(0), (blocks - 1).cast("int"))).otherwise(F.array(own))
    return join_bounded(members, large, "grp", "left", bound_rows).select(*members.columns, cells.alias("cells"))


def open_groups(reached: DataFrame) -> DataFrame:
    """Groups in more than one piece: their largest component ``main``, and
    the number of blocks ``rests`` that hold the members outside it."""
    parts = reached.groupBy("grp", "blocks", "known").count()
    return parts.groupBy("grp").agg(
        F.max_by("known", "count").alias("main"),
        F.ceil((F.sum("count") - F.max("count")) * F.max("blocks") / F.sum("count")).cast("int").alias("rests")
    ).where("rests > 0")


def second_cells(reached: DataFrame, unfinished: DataFrame, bound_rows: int) -> DataFrame:
    """Add ``cells`` for comparing members outside the largest component (side
    2) with all members (side 1).  A pair of two outsiders meets once."""
    outside = F.col("known") != F.col("main")
    own, other = F.pmod(F.xxhash64("id"), "blocks").cast("int"), F.pmod(F.hash("id"), "rests").cast("int")

    def cell(block, rest, side):
        return F.struct((block * F.col("rests") + rest).alias("cell"), F.lit(side).alias("side"))

    among_all = F.transform(F.sequence(F.lit(0), F.when(outside, other).otherwise(F.col("rests") - 1)),
                            lambda rest: cell(own, rest, 1))
    as_rest = F.transform(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")), lambda block: cell(block, other, 2))
    cells = F.when(outside, F.concat(among_all, as_rest)).otherwise(among_all)
    return join_bounded(reached, unfinished, "grp", bound_rows=bound_rows).withColumn("cells", cells).drop(
        "blocks", "main", "rests")


def _components(members: DataFrame, blocks: DataFrame, compare, load=lambda members: members) -> DataFrame:
    """(id, component) under the links that ``compare`` finds in each group.

    ``members`` has ``grp`` and ``id``; ``load`` adds what is compared, once
    for every member.  ``blocks`` lists the groups of more than one block.
    """

    def links(placed: DataFrame) -> DataFrame:
        return placed.repartition(*BLOCKED).sortWithinPartitions(*BLOCKED, "id").mapInArrow(compare, "a long, b long")

    large = materialize(blocks, "large-groups")
    n = large.count()
    if not n:
        return connected_components(links(load(members).withColumn("cell", F.lit(0))))
    placed = load(first_cells(members, large, n))
    found = connected_components(links(placed.withColumn("cell", F.explode("cells")).drop("cells")))
    reached = materialize(join_bounded(members, large, "grp", bound_rows=n).join(found, "id", "left").withColumn(
        "known", F.coalesce("component", "id")).drop("component"), "reached")
    unfinished = materialize(open_groups(reached), "unfinished-groups")
    n = unfinished.count()
    if not n:
        return found
    placed = load(second_cells(reached, unfinished, n)).withColumn("at", F.explode("cells"))
    more = links(placed.withColumns({"cell": F.col("at.cell"), "side": F.col("at.side")}).drop("at", "cells"))
    return connected_components(more.union(found.select("id", "component")))


def _state(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Each row's component so far, and its side: rows of one side are not compared."""
    if "side" in table.column_names:
        return table["known"].to_numpy().copy(), table["side"].to_numpy()
    return table["id"].to_numpy().copy(), np.arange(table.num_rows)


def _edges(found) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _agreeing(a: np.ndarray, b: np.ndarray, matches: int) -> np.ndarray:
    return (a == b).sum(axis=1) >= matches


def _merge_lists(batches, matches: int):
    """Links between the members of each posting list that agree often enough."""
    for table in whole_groups(batches, BLOCKED):
        bounds = group_bounds(table, BLOCKED)
        sizes = np.diff(bounds)
        first, end = np.repeat(bounds[:-1], sizes), np.repeat(bounds[1:], sizes)
        ids, (label, side), found = table["id"].to_numpy(), _state(table), []
        brief = np.frombuffer(b"".join(table["brief"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
        active, step = np.flatnonzero(sizes[np.searchsorted(bounds, first, "right") - 1] > 1), 1
        while len(active := active[active + step < end[active]]):
            near = active + step
            test = (label[active] != label[near]) & (side[active] != side[near])
            i, j = active[test], near[test]
            keep = _agreeing(brief[i], brief[j], matches)
            for x, y in zip(i[keep], j[keep]):
                if label[x] != label[y]:
                    own = label[first[x]:end[x]]
                    own[own == label[y]] = label[x]
                    found.append((ids[x], ids[y]))
            step += 1
        yield _edges(found)


def _compare_sets(similarity: float):
    """Links between members of each group whose full sets are similar."""
    percent = round(similarity * 100)

    def run(batches):
        for table in whole_groups(batches, BLOCKED):
            bounds, found = group_bounds(table, BLOCKED), []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if hi - lo < 2:
                    continue
                group = table.slice(lo, hi - lo)
                ids, (label, side) = group["id"].to_numpy(), _state(group)
                sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
                sizes = np.array([len(s) for s in sets])
                starts = np.concatenate([[0], np.cumsum(sizes)])
                words = np.unique(np.concatenate(sets), return_inverse=True)[1]
                mark = np.zeros(words.max() + 1, bool)
                for i in range(len(ids) - 1):
                    rest = np.arange(i + 1, len(ids))
                    small, large = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
                    rest = rest[(label[rest] != label[i]) & (100 * small >= percent * large)
                                & (side[rest] != side[i])]
                    if not len(rest):
                        continue
                    own = words[starts[i]:starts[i + 1]]
                    mark[own] = True
                    for part in np.array_split(rest, -(-len(rest) // 256)):
                        part = part[label[part] != label[i]]
                        if not len(part):
                            continue
                        spans = [mark[words[starts[j]:starts[j + 1]]] for j in part]
                        common = np.add.reduceat(np.concatenate(spans).astype(np.int64),
                                                 np.concatenate([[0], np.cumsum(sizes[part])[:-1]]))
                        union = sizes[i] + sizes[part] - common
                        for j in part[100 * common >= percent * union]:
                            if label[j] != label[i]:
                                label[label == label[j]] = label[i]
                                found.append((ids[i], ids[j]))
                    mark[own] = False
            yield _edges(found)

    return run


def _with_sets(docs: DataFrame, members: DataFrame, shingle_words: int) -> DataFrame:
    """Add the full shingle sets of the listed documents, read again from their texts."""
    schema = T.StructType([*members.schema, T.StructField("shingles", T.BinaryType())])

    def run(batches):
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                keys, bounds = shingle_sets(batch["text"][lo:hi], shingle_words)
                sets = [keys[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][lo:hi] for c in schema.names[:-1]), pa.array(sets, pa.binary())], names=schema.names)

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    # With its cells a listed row takes a few times the space of a plain one.
    return join_bounded(texts, members, "id", bound_rows=4 * members.count()).select(
        *members.columns, "text").mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """Component of every document under near-duplicate links.

    Two documents are linked when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles (ASCII letters without case) is at least
    ``similarity``, which must be 0.8 or more in whole hundredths.  Result:
    one row per input row with ``doc_id``, ``n_shingles``, ``component_id``
    (smallest reachable doc_id, its own included) and ``kept``.

    Documents without words link with nothing.  A text shorter than a
    shingle is one shingle.  A row with a null doc_id links with nothing
    either: it has a null component and is kept.  Rows that repeat a doc_id
    count as one document.  Further columns are ignored.
    """
    if not 0.8 <= similarity <= 1:
        raise ValueError("similarity must be from 0.8 to 1")
    signed = materialize(sign(docs, shingle_words), "signatures")
    classes = materialize(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b").agg(
            F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")),
        "classes")
    matches = least_matches(similarity)
    postings = _post(classes, matches, _common_values(classes))
    lists = postings.groupBy("grp").count().where(F.col("count") > LIST_BLOCK).select(
        "grp", F.ceil(F.col("count") / LIST_BLOCK).alias("blocks"))
    candidates = _components(postings, lists, lambda batches: _merge_lists(batches, matches))
    members = materialize(candidates.withColumnRenamed("component", "grp"), "candidates")
    volumes = members.join(classes.select("id", "n"), "id").groupBy("grp").agg(
        F.greatest(F.ceil(F.sum("n") * 8 / SET_BLOCK_BYTES), F.ceil(F.count("*") / LIST_BLOCK)).alias("blocks")
    ).where("blocks > 1")
    components = _components(members, volumes, _compare_sets(similarity),
                             lambda listed: _with_sets(docs, listed, shingle_words))
    labelled = classes.select("set_a", "set_b", "id").join(components, "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("found"))
    linked = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(labelled, ["set_a", "set_b"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("found"))
                       .otherwise(F.col("doc_id")))
    return linked.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
