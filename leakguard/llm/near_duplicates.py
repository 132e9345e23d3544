"""Near-duplicate documents by a chosen-path similarity join on minwise tokens.

Documents are sets of five-word shingles with a sketch of minwise tokens. In each
of several independent trees a document follows, at every node, two tokens that the
node's path picks, into one child per token value. Similar documents agree on most
tokens, so they share a child with high probability. Small nodes compare their
members exhaustively; crowded ones branch again, unless most members resemble the
first one. The trees only decide which sets are brought together: every link is
confirmed on the full sets.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.components import connected_components
from leakguard.llm.storage import stored
from leakguard.llm.text_batches import (LOWER, SPACES, Chunk, binaries, chunks, mix, row_of,
                                        sequence_hashes, signed, span_hashes, spans, whole_groups)
from leakguard.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 85
TOKENS = 64
#: Sketches of linked sets agree on fewer tokens than this once in about ten million pairs.
MIN_TOKENS = 38
#: Two paths a node in four trees miss a pair at the lowest similarity once in a million.
TREES, SMALL_NODE = 4, 2048
#: Below so many levels only every fourth node has two paths. At the lowest similarity a pair still
#: shares ever more nodes, while documents that only share passages grow fewer per node.
FORKED_LEVELS = 4
#: A crowded node is one group of candidates if this share of its members resembles the first.
ALIKE_SHARE = 0.75
#: Shingles that one task compares at most, twice over.
BLOCK_SHINGLES = 1_000_000

FACTORS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all rows, and the first of each row."""
    starts, ends, first = spans(chunk, ~SPACES)
    words = span_hashes(LOWER[chunk.data], starts, ends)
    rows, left = row_of(first), np.repeat(first[1:], np.diff(first)) - np.arange(len(starts))
    full = np.flatnonzero(left >= SHINGLE_WORDS)
    values, owners = [sequence_hashes(words, SHINGLE_WORDS)[full]], [rows[full]]
    for n in range(1, SHINGLE_WORDS):   # the whole text of a shorter row is its only shingle
        short = np.flatnonzero(np.diff(first) == n)
        values.append(sequence_hashes(words, n)[first[short]])
        owners.append(short)
    values, owners = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], np.searchsorted(owners[new], np.arange(len(chunk) + 1))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        values, first = shingle_sets(chunk)
        some = np.flatnonzero(np.diff(first))
        digests = np.zeros((2, len(chunk)), np.uint64)
        tokens = np.zeros((len(chunk), TOKENS), np.uint16)
        if len(some):
            at = first[some]
            digests[0, some] = np.add.reduceat(mix(values), at)
            digests[1, some] = np.add.reduceat(mix(values ^ np.uint64(0xA5A5A5A5)), at)
            short = (values >> np.uint64(32)).astype(np.uint32)
            for i, factor in enumerate(FACTORS):
                least = np.minimum.reduceat(short * factor, at).astype(np.uint64)
                tokens[some, i] = mix(least).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column("doc_id"), pa.array(np.diff(first)), signed(digests[0]),
             signed(digests[1]),
             binaries(tokens.reshape(-1).view(np.uint8), np.arange(len(chunk) + 1) * 2 * TOKENS)],
            ["doc_id", "n_shingles", "digest_a", "digest_b", "sketch"])


def _labels(linked: np.ndarray) -> np.ndarray:
    """Smallest reachable position for each row of a square link matrix."""
    labels = np.arange(len(linked))
    while True:
        least = np.minimum(labels, np.where(linked, labels, len(labels)).min(axis=1))
        if (least == labels).all():
            return labels
        labels = least


def _similar_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members of small nodes whose sketches agree enough, each to its smallest doc_id.

    Rows come in the order of path and doc_id.
    """
    for batch in whole_groups(batches, "path"):
        path = np.asarray(batch.column("path"))
        sketch = _tokens(batch.column("sketch"))
        cuts = np.flatnonzero(np.diff(path)) + 1
        target = np.arange(len(path))
        for low, high in zip([0, *cuts], [*cuts, len(path)]):
            agreed = np.zeros((high - low, high - low), np.uint8)
            for token in np.ascontiguousarray(sketch[low:high].T):
                agreed += token[:, None] == token
            target[low:high] = _labels(agreed >= MIN_TOKENS) + low
        moved, ids = np.flatnonzero(target != np.arange(len(path))), batch.column("doc_id")
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(target[moved]))], ["a", "b"])


def _tokens(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(-1, TOKENS)


def _resemble_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each member's sketch agrees enough with that of its node's first member."""
    for batch in batches:
        agreed = (_tokens(batch.column("sketch")) == _tokens(batch.column("first_sketch"))).sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("path", "doc_id", "sketch", "first")), pa.array(agreed >= MIN_TOKENS)],
            ["path", "doc_id", "sketch", "first", "alike"])


def _branch(members: DataFrame, forked: bool) -> DataFrame:
    """Send each member of a node to the one or two children that the node's path picks."""
    one = F.pmod(F.xxhash64("path"), F.lit(TOKENS))
    two = F.pmod(one + 1 + F.pmod(F.xxhash64("path", F.lit(2)), F.lit(TOKENS - 1)), F.lit(TOKENS))
    child = [F.xxhash64("path", at, F.substring("sketch", (2 * at + 1).cast("int"), F.lit(2)))
             for at in (one, two)]
    both = F.lit(True) if forked else F.pmod(F.xxhash64("path", F.lit(3)), F.lit(4)) == 0
    return members.select(F.explode(F.when(both, F.array(*child)).otherwise(F.array(child[0]))).alias("path"),
                          "doc_id", "sketch")


def candidate_links(sketches: DataFrame) -> DataFrame:
    """Links (a, b) that hold every pair likely to be similar together, from doc_id and sketch.

    A node branches until it is small or its members resemble each other. Members of a crowded
    node that never part agree on every token, so the branching ends.
    """
    nodes = sketches.select(F.explode(F.array(*[F.lit(t).cast("long") for t in range(TREES)])).alias("path"),
                            "doc_id", "sketch")
    links = []
    for level in itertools.count():
        children = _branch(nodes, level < FORKED_LEVELS)
        sizes = children.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        children = stored(children.join(sizes.hint("merge"), "path"), "nodes")
        small = children.where(F.col("size") <= SMALL_NODE).select("path", "doc_id", "sketch")
        links.append(small.repartition("path").sortWithinPartitions("path", "doc_id")
                     .mapInArrow(_similar_members, "a long, b long"))
        crowded = children.where(F.col("size") > SMALL_NODE).select("path", "doc_id", "sketch")
        if crowded.isEmpty():
            return functools.reduce(DataFrame.union, links)
        first = crowded.groupBy("path").agg(F.min(F.struct("doc_id", "sketch")).alias("least")).select(
            "path", F.col("least.doc_id").alias("first"), F.col("least.sketch").alias("first_sketch"))
        judged = stored(crowded.join(first, "path").mapInArrow(
            _resemble_first, "path long, doc_id long, sketch binary, first long, alike boolean"), "crowded")
        groups = judged.groupBy("path").agg((F.avg(F.col("alike").cast("int")) >= ALIKE_SHARE).alias("group"))
        judged = judged.join(groups, "path")
        links.append(judged.where("group or alike").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
        nodes = judged.where("not group").select("path", "doc_id", "sketch")


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        values, first = shingle_sets(chunk)
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column("doc_id"), chunk.rows.column("coarse"), chunk.rows.column("blocks"),
             binaries(values.view(np.uint8), first * 8)], ["doc_id", "coarse", "blocks", "shingles"])


def linked_sets(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Component (smallest position) of each set under the similarity threshold.

    ``values[first[i]:first[i + 1]]`` are the distinct members of set i.
    """
    count, sizes = len(first) - 1, np.diff(first)
    labels, rows = np.arange(count), row_of(first)
    _, column, copies = np.unique(values, return_inverse=True, return_counts=True)
    shared = copies > 1
    number = np.cumsum(shared) - 1
    held = shared[column]
    rows, column = rows[held], number[column[held]]
    by_column = np.argsort(column, kind="stable")
    holders, begin = rows[by_column], np.searchsorted(column[by_column], np.arange(shared.sum() + 1))
    at = np.searchsorted(rows, np.arange(count + 1))
    dense = None
    if count * int(shared.sum()) <= 1 << 25:
        dense = np.zeros((count, int(shared.sum())), np.float32)
        dense[rows, column] = 1
    step = 256 if dense is not None else 1
    for low in range(0, count, step):
        if dense is not None:
            common = dense[low:low + step] @ dense.T
        else:
            own = column[at[low]:at[low + 1]]
            pieces = [holders[begin[c]:begin[c + 1]] for c in own]
            common = np.bincount(np.concatenate(pieces) if pieces else [], minlength=count)[None].astype(float)
        union = sizes[low:low + step, None] + sizes[None] - common
        near = 100 * common >= MIN_PERCENT * union
        for i, links in enumerate(near, low):
            groups = np.unique(labels[np.append(np.flatnonzero(links), i)])
            if len(groups) > 1:
                labels[np.isin(labels, groups)] = groups[0]
    return labels


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows that share a block, confirmed on the full sets.

    Rows come in the order of doc_id, so each links to the smallest of its group.
    """
    def compare(rows: pa.Table) -> pa.RecordBatch:
        sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
        labels = linked_sets(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
        ids = rows.column("doc_id").combine_chunks()
        return pa.RecordBatch.from_arrays([ids, ids.take(pa.array(labels))], ["a", "b"])

    open_rows: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.asarray(batch.column("block"))
        cuts = np.flatnonzero(np.diff(key)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(key)]):
            piece = pa.Table.from_batches([batch.slice(low, high - low)])
            if open_rows and open_rows[0].column("block")[0].as_py() != key[low]:
                yield compare(pa.concat_tables(open_rows))
                open_rows = []
            open_rows.append(piece)
    if open_rows:
        yield compare(pa.concat_tables(open_rows))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents linked by 85 % or more of shared five-word shingles.

    Words are runs without white space, A-Z lower-cased; a text of fewer than five words is one
    shingle. Returns doc_id, n_shingles, component_id (the smallest integer doc_id reachable over
    links) and kept (whether that is the document itself), one row per input row. A null or blank
    text has no shingle and no link. Rows that share a doc_id are one document for linking; rows
    without a doc_id are linked with nothing and kept. An empty table gives an empty result.

    Equal sets are merged before any comparison. Node sizes and group members grow with the
    documents, so they are joined by merging at every size and never broadcast. Groups too large for
    one task are compared in pairs of blocks, so no group is held whole.
    """
    texts = docs.select("doc_id", "text")
    sets = stored(texts.mapInArrow(
        _sketches, "doc_id long, n_shingles long, digest_a long, digest_b long, sketch binary"), "sketches")
    digest = ["digest_a", "digest_b"]
    distinct = stored(sets.where("n_shingles > 0 and doc_id is not null")
                      .groupBy("n_shingles", *digest, "sketch").agg(F.min("doc_id").alias("doc_id")), "sets")

    coarse = connected_components(candidate_links(distinct.select("doc_id", "sketch")))
    coarse = stored(distinct.join(coarse.withColumnRenamed("vertex", "doc_id"), "doc_id")
                    .select("doc_id", "n_shingles", F.col("component").alias("coarse")), "coarse")
    blocks = coarse.groupBy("coarse").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = coarse.join(blocks, "coarse").select("doc_id", "coarse", "blocks").distinct()
    full = texts.join(members.hint("merge"), "doc_id").mapInArrow(
        _full_sets, "doc_id long, coarse long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1),
                        lambda other: F.xxhash64("coarse", F.least(own, other), F.greatest(own, other)))
    links = (full.select("doc_id", "shingles", F.explode(pairs).alias("block"))
             .repartition("block").sortWithinPartitions("block", "doc_id").mapInArrow(_confirmed, "a long, b long"))
    groups = connected_components(links)

    first = distinct.select(*digest, F.col("doc_id").alias("vertex")).join(groups, "vertex", "left")
    return (sets.select("doc_id", "n_shingles", *digest).join(first, digest, "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component", "vertex", "doc_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document; one document of each group is kept."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
