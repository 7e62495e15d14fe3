"""Near-duplicate documents by a similarity join over recursively chosen shingles.

Each document is a set of word shingles. In several independent trees a document goes to the node
of the shingle with the smallest hash, so two documents meet with a chance that grows with their
similarity. Small nodes are compared exhaustively; large ones compare all members with two of their
documents. Only where the members of a large node are not mostly one group by then do they branch once
more, each into several nodes. What is still large and undecided is compared exhaustively in pairs of
blocks. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rfmstore.llm.units import LOWER_CASE, MULTIPLIERS, gram_codes, mix, word_units
from rfmstore.session import cut_lineage

TREES = 16
BRANCHES = 3
HASHES = 1 + BRANCHES  # of a tree: for its first nodes, and for every branch
SMALL_NODE = 48
BLOCK_DOCS = 2048
BLOCK_SHINGLES = 1 << 22
PIECE_BYTES = 1 << 20
BROADCAST_IDS = 1 << 23  # documents to compare, up to which the others are left where they lie
LIKELY = 0.7
POSSIBLE = 0.55  # five standard errors below a similarity of 0.8
SKETCH = "doc_id long, n_shingles long, low long, high long, minima array<int>"


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle codes of each text; shorter texts are one shingle."""
    units = word_units(texts, LOWER_CASE)
    codes = gram_codes(units.codes, words)
    sets = []
    for start, stop in zip(units.bounds[:-1].tolist(), units.bounds[1:].tolist()):
        if stop - start >= words:
            own = np.sort(codes[start : stop - words + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            sets.append(gram_codes(units.codes[start:stop], stop - start) if stop > start
                        else np.zeros(0, np.uint64))
    return sets


def sketch_batches(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Set size, a 128-bit code of the whole set, and the smallest hashes of every tree."""
    seeds = mix(np.arange(1, TREES * HASHES + 1, dtype=np.uint64) * MULTIPLIERS[2]) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                sets = shingle_sets(part["text"], words)
                sizes = np.array([len(x) for x in sets])
                full = np.flatnonzero(sizes)
                if not len(full):
                    continue
                codes = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                minima = np.stack([np.minimum.reduceat(codes * seed, starts) for seed in seeds], 1)
                minima = (mix(minima) >> np.uint64(32)).astype(np.uint32)
                low = np.add.reduceat(mix(codes), starts)
                high = np.add.reduceat(mix(codes ^ MULTIPLIERS[0]), starts)
                offsets = pa.array(np.arange(len(full) + 1) * len(seeds), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(full)), pa.array(sizes[full], pa.int64()),
                     pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                     pa.ListArray.from_arrays(offsets, pa.array(minima.reshape(-1).view(np.int32)))],
                    ["doc_id", "n_shingles", "low", "high", "minima"],
                )

    return sketch


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about PIECE_BYTES of text."""
    lengths = np.array([len(x or "") for x in batch["text"].to_pylist()])
    _, starts = np.unique(np.cumsum(lengths) // PIECE_BYTES, return_index=True)
    for start, stop in zip(starts, np.append(starts[1:], len(lengths))):
        yield batch.slice(start, stop - start)


def first_nodes(sketches: DataFrame) -> DataFrame:
    """Each document in one node of every tree, with the hashes that it would branch by."""
    trees = F.array(*[
        F.struct(F.xxhash64(F.lit(t), F.col("minima")[t * HASHES]).alias("node"),
                 F.slice("minima", t * HASHES + 2, BRANCHES).alias("branches"))
        for t in range(TREES)])
    return sketches.select("doc_id", F.inline(trees))


def branched(rows: DataFrame) -> DataFrame:
    """Each row in BRANCHES nodes further down."""
    return rows.select("doc_id", "group", "node", F.posexplode("branches").alias("n", "minimum")).select(
        "doc_id", "group", F.xxhash64("node", "n", "minimum").alias("node"))


def leaders(rows: DataFrame) -> DataFrame:
    """One pair (a, b) for each document b that is not the first of all its nodes.

    Of the first documents of its nodes, a is the one that leads most of them, so the copies in a
    large group nearly all meet the same document.
    """
    nodes = rows.groupBy("node").agg(F.min("doc_id").alias("a"), F.count("*").alias("size")).where("size > 1")
    led = rows.select("node", F.col("doc_id").alias("b")).join(nodes, "node").where("b > a")
    return led.groupBy("b", "a").agg(F.count("*").alias("n")).groupBy("b").agg(
        F.max(F.struct("n", (-F.col("a")).alias("last"), "a")).alias("most")).select("most.a", "b")


def meetings(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (a, b), a < b, that some node brings together, and the rows of large nodes.

    In small nodes all members meet. A member of large nodes meets two documents, in however many of
    them it is: the first of their first ones, and one of those drawn at random for each node. Members
    of one group need not meet: a row's group is the document itself or one that it is linked with.
    """
    member = F.struct("doc_id", "group")
    nodes = rows.groupBy("node").agg(
        F.count("*").alias("size"), F.min(member).alias("first"),
        F.min_by(member, F.xxhash64("doc_id", "node")).alias("any"))
    rows = cut_lineage(rows.join(nodes.where("size > 1"), "node"))
    large = rows.where(F.col("size") > SMALL_NODE)
    members = rows.where(F.col("size") <= SMALL_NODE).groupBy("node").agg(F.collect_list(member).alias("members"))
    strange = "{0}.group != {1}group and {0}.group != {1}doc_id and {0}.doc_id != {1}group and {0}.doc_id != {1}doc_id"
    first = F.min(F.when(F.expr(strange.format("first", "")), F.col("first.doc_id")))
    drawn = F.max_by("any.doc_id", F.when(F.expr(strange.format("any", "")), F.xxhash64("doc_id", "any.doc_id")))
    guided = large.groupBy("doc_id").agg(F.array(first, drawn).alias("guides")).select(
        F.explode("guides").alias("x"), F.col("doc_id").alias("y")).where("x is not null")
    met = members.select("members", F.explode("members").alias("x")).select("x", F.explode("members").alias("y")).where(
        "x.doc_id < y.doc_id and " + strange.format("x", "y.")).select("x.doc_id", "y.doc_id").toDF("x", "y")
    pairs = met.unionByName(guided).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return pairs.distinct(), large.drop("size", "first", "any", "group")


def undecided(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of nodes whose members are in more than one group (a, label), with their group.

    Each row also has its node's largest group (host), and whether no more members than its own, and
    than fit in a block, are outside it (settled).
    """
    members = rows.join(groups.select(F.col("a").alias("doc_id"), "label"), "doc_id", "left").withColumn(
        "group", F.coalesce("label", "doc_id")).drop("label")
    parted = members.groupBy("node", "group").agg(F.count("*").alias("n")).groupBy("node").agg(
        F.sum("n").alias("size"), F.max(F.struct("n", "group")).alias("most")).where("size > most.n")
    guests = F.col("size") - F.col("most.n")
    return cut_lineage(members.join(parted.select(
        "node", F.col("most.group").alias("host"),
        ((guests <= F.col("most.n")) & (guests <= BLOCK_DOCS)).alias("settled")), "node"))


def shared_minima(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add the share of equal minima, an estimate of the similarity."""
    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("minima").alias(f"minima_{name}"))
    equal = F.aggregate(
        F.zip_with("minima_a", "minima_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return pairs.join(side("b"), "b").join(side("a"), "a").select(
        "a", "b", (equal / F.lit(float(TREES * HASHES))).alias("estimate"))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids; if the ids are too many to broadcast, all documents."""
    return docs.join(F.broadcast(ids), "doc_id", "left_semi") if ids.count() <= BROADCAST_IDS else docs


def confirm(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                unique = part["text_a"].dictionary_encode()  # a's rows lie together
                firsts = shingle_sets(unique.dictionary, words)
                seconds = shingle_sets(part["text_b"], words)
                keep = []
                for i, second in zip(unique.indices.to_pylist(), seconds):
                    first = firsts[i]
                    both = len(np.intersect1d(first, second, assume_unique=True))
                    keep.append(100 * both >= percent * (len(first) + len(second) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = cut_lineage(pairs.select("a", "b"))
    ids = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    needed = texts_of(docs, ids)
    side = lambda name: needed.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    joined = pairs.join(side("b"), "b").join(side("a"), "a")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long")


def links_between(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Links that join the groups of two blocks, or of one block with itself.

    Documents that already are in one group are not compared.
    """
    left, right = (table[x][0].as_py() for x in ("left", "right"))
    ids, groups, block = (table[x].to_numpy().copy() for x in ("doc_id", "group", "block"))
    minima = table["minima"].combine_chunks().flatten().to_numpy().reshape(-1, TREES * HASHES).T.copy()
    sets = shingle_sets(table["text"].combine_chunks(), words)
    sizes = np.array([len(x) for x in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    numbers = np.split(numbers, np.cumsum(sizes)[:-1])
    marked = np.zeros(sum(sizes), np.int64)
    rows, others = np.flatnonzero((block == left) & (sizes > 0)), np.flatnonzero((block == right) & (sizes > 0))
    links = []
    for start in range(0, len(rows), 128):
        some = rows[start : start + 128]
        equal = np.zeros((len(some), len(others)), np.uint8)
        for hashes in minima:
            equal += hashes[some][:, None] == hashes[others]
        near = equal >= POSSIBLE * TREES * HASHES
        for row, possible in zip(some.tolist(), near):
            partners = others[possible & (groups[others] != groups[row])]
            partners = partners[partners > row] if left == right else partners
            if not len(partners):
                continue
            marked[numbers[row]] = 1
            parts = [numbers[x] for x in partners.tolist()]
            starts = np.cumsum(sizes[partners]) - sizes[partners]
            both = np.add.reduceat(marked[np.concatenate(parts)], starts)
            marked[numbers[row]] = 0
            for other in partners[100 * both >= percent * (sizes[row] + sizes[partners] - both)].tolist():
                if groups[other] != groups[row]:
                    links.append((int(ids[row]), int(ids[other])))
                    groups[groups == groups[other]] = groups[row]
    return pa.table([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])


def links_in_large_nodes(
    members: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int
) -> DataFrame:
    """The links (a, b) still missing between members (doc_id, group, host) of large nodes.

    Nodes with the same largest group (host) are taken together, so its members are not copied for each.
    They are dealt into blocks of bounded size, the other documents into blocks of their own, which
    meet all blocks; the largest group's blocks need not meet each other.
    """
    gathered = cut_lineage(members.select("host", "doc_id", "group").distinct())
    at_home = F.col("group") == F.col("host")
    sized = gathered.join(sketches.select("doc_id", "n_shingles"), "doc_id")
    share = lambda which: F.ceil(F.greatest(
        F.count_if(which) / BLOCK_DOCS, F.sum(F.when(which, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES)).cast("int")
    parts = sized.groupBy("host").agg(share(~at_home).alias("guests"), share(at_home).alias("homes"))
    dealt = lambda blocks: F.pmod(F.xxhash64("doc_id", "host"), blocks).cast("int")
    placed = gathered.join(parts, "host").withColumn(
        "block", F.when(at_home, F.col("guests") + dealt("homes")).otherwise(dealt("guests")))
    last = F.when(at_home, F.col("guests") - 1).otherwise(F.col("guests") + F.col("homes") - 1)
    every = placed.withColumn("other", F.explode(F.sequence(F.lit(0), last))).select(
        "host", "doc_id", "group", "block",
        F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    wanted = gathered.select("doc_id").distinct()
    contents = sketches.join(wanted, "doc_id", "left_semi").select("doc_id", "minima").join(
        texts_of(docs, wanted), "doc_id")
    compare = lambda table: links_between(table, words, percent)
    return every.join(contents, "doc_id").groupBy("host", "left", "right").applyInArrow(compare, "a long, b long")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every id in the links (a, b): the smallest id it is connected with."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = cut_lineage(both.distinct())
    labels = cut_lineage(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("label")))
    while True:
        near = edges.join(labels.select(F.col("a").alias("b"), "label"), "b").select("a", "label")
        own = labels.select("a", "label", F.col("label").alias("old"))
        closer = near.unionByName(own, allowMissingColumns=True).groupBy("a").agg(
            F.min("label").alias("label"), F.max("old").alias("old"))
        jump = labels.select(F.col("a").alias("label"), F.col("label").alias("beyond"))
        closer = cut_lineage(closer.join(jump, "label", "left").select(
            "a", F.least("label", F.coalesce("beyond", "label")).alias("label"), "old"))
        labels = closer.select("a", "label")
        if closer.where("label < old").isEmpty():
            return labels


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (a, label) after more links (a, b)."""
    links = cut_lineage(links)
    if links.isEmpty():
        return groups
    return smallest_reachable(links.unionByName(groups.select("a", F.col("label").alias("b"))))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % similar.

    Words are split at ASCII white space and A-Z is lower-cased; a text with fewer words is one
    shingle, an empty or null text has none and is linked with nothing. Similarity is the size
    of the intersection over that of the union. Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and kept (true for that
    document). A null id is linked with nothing and kept; rows that share an id are one
    document. Other columns are ignored.

    A pair of similarity 0.8 is missed with a chance of about four in a million, however many
    documents resemble it: its hashes then suggest a similarity below POSSIBLE.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = cut_lineage(docs.where("doc_id is not null").mapInArrow(sketch_batches(words), SKETCH))
    sets = sketches.groupBy("low", "high", "n_shingles").agg(F.min("doc_id").alias("a"))
    copies = sketches.join(sets, ["low", "high", "n_shingles"]).select("a", F.col("doc_id").alias("b"))
    single = sketches.select("doc_id", "n_shingles", "minima").join(sets.select(F.col("a").alias("doc_id")), "doc_id", "left_semi")
    rows = cut_lineage(first_nodes(single))
    likely = shared_minima(leaders(rows), single).where(F.col("estimate") >= LIKELY)
    links = cut_lineage(confirm(likely, docs, words, percent))
    linked = links.select(F.col("b").alias("doc_id"), F.col("a").alias("group"))  # one link for each document
    met, large = meetings(rows.join(linked, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id")))
    rest = confirm(shared_minima(met, single).where(F.col("estimate") >= POSSIBLE), docs, words, percent)
    groups = smallest_reachable(links.unionByName(rest).unionByName(copies.where("a < b")))
    # Going on costs nothing for nodes that turned out to be one group. Where one group prevails, the
    # others are few enough to be compared with it at once.
    large = undecided(large, groups)
    mixed = large.where("not settled")
    if not mixed.isEmpty():
        met, smaller = meetings(cut_lineage(branched(mixed)))
        likely = shared_minima(met, single).where(F.col("estimate") >= POSSIBLE)
        groups = joined(groups, confirm(likely, docs, words, percent))
        large = undecided(large.where("settled").select("node", "doc_id").unionByName(smaller.select("node", "doc_id")), groups)
    if not large.isEmpty():
        groups = joined(groups, links_in_large_nodes(large, single, docs, words, percent))
    sizes = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return (
        docs.select("doc_id").join(sizes, "doc_id", "left")
        .join(groups.withColumnRenamed("a", "doc_id"), "doc_id", "left")
        .select(
            "doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
            F.coalesce("label", "doc_id").alias("component_id"),
            F.coalesce(F.col("label") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )
