"""The prefix trie of a table of conversations: which openings they share, and what caching them saves.

Every conversation becomes a path of turn digests. Paths are range-partitioned
into shards, and the prefixes of the splitters between shards form a skeleton:
only its nodes can have members in several shards. Its small trie is broadcast.
Each shard then sorts its own paths and finishes all other nodes, while the skeleton's
nodes send partial aggregates that are added up afterwards, from the deepest to the root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import written

#: Turns of a shard, paths sampled for each splitter, and ids hashed at once.
SHARD, SAMPLED, IDS = 100_000, 32, 1000
#: Bytes of a turn in a path: MD5 of role and text, then the number of words.
TURN = 20
FIRST = -(1 << 63)
#: What shards return. ``node`` numbers a skeleton node; then the row is one part of it, or with ``part`` a run of ids that end there.
ROWS = (
    "node int, shard int, part int, ends string, conv_id bigint, depth bigint, parent_node int, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
)


def turn_key(role: Column, text: Column) -> Column:
    """The turn in a path, as hex digits: equal for equal roles and texts, null as empty."""
    role, text = F.coalesce(role.cast("string"), F.lit("")), F.coalesce(text.cast("string"), F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(words), 8, "0"))


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``id, path, turns`` of each conversation in ``conv_id, turn, role, text``; ``conversations`` adds ids without turns."""
    order = F.struct(F.col("turn").isNotNull(), "turn", F.coalesce("role", F.lit("")), turn_key(F.col("role"), F.col("text")).alias("key"))
    rows = turns.select(F.col("conv_id").cast("long").alias("id"), order.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("id")), allowMissingColumns=True)
    ordered = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.size("turns").alias("turns"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths share from the start."""
    if b.startswith(a):
        return len(a) // TURN
    at = 0
    while a[at : at + TURN] == b[at : at + TURN]:
        at += TURN
    return at // TURN


def splitters(sample: list[tuple[bytes, int]], shards: int) -> list[tuple[bytes, int]]:
    """Points (path, id) that cut the sampled paths into ``shards`` ranges of about as many turns, as short as can be."""
    sample = sorted(set(sample))
    total, seen, found = sum(len(p) // TURN + 1 for p, _ in sample), 0, []
    for before, here in zip(sample, sample[1:]):
        seen += len(before[0]) // TURN + 1
        if seen * shards >= total * (len(found) + 1) and len(found) < shards - 1:
            same = before[0] == here[0]
            found.append(here if same else (here[0][: (shared_turns(before[0], here[0]) + 1) * TURN], FIRST))
    return found


def skeleton(points: list[tuple[bytes, int]]) -> dict[bytes, int]:
    """A number for every prefix of the splitters' paths, parents first."""
    found = {b""}
    for path, _ in points:
        while path not in found:
            found.add(path)
            path = path[:-TURN]
    return {path: k for k, path in enumerate(sorted(found, key=lambda p: (len(p), p)))}


class _Node:
    __slots__ = ("path", "number", "least", "convs", "children", "leaves", "saved", "ends", "below")

    def __init__(self, path: bytes, number: int | None):
        self.path, self.number, self.least = path, number, None
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends, self.below = [], []


def shard_nodes(rows: list[tuple[bytes, int]], known: dict[bytes, int], shard: int) -> list[list]:
    """The nodes of a shard's paths, as rows of ``ROWS``; ``known`` numbers the skeleton."""
    done: list[list] = []

    def close(node: _Node, parent: _Node | None) -> None:
        depth = len(node.path) // TURN
        if node.number is None:
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * int.from_bytes(node.path[-4:], "big")
            digest = hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest()
            number = parent.number
            row = [None, shard, None, digest, node.least, depth, number, None, node.convs, node.children, node.leaves, node.saved]
            if number is None:
                parent.below.append(row)
            done.append(row)
            parent.convs += node.convs
            parent.children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved
            parent.least = node.least if parent.least is None else min(parent.least, node.least)
        else:
            done.append([node.number, shard, None, None, node.least, depth, None, None, node.convs, node.children, node.leaves, node.saved])
            for part, at in enumerate(range(0, len(node.ends), IDS)):
                ids = ",".join(map(str, node.ends[at : at + IDS]))
                done.append([node.number, shard, part, ids, *[None] * 8])
        for row in node.below:
            row[7] = node.least

    stack = [_Node(b"", known[b""])]
    for path, key in sorted(rows):
        shared = shared_turns(stack[-1].path, path)
        while len(stack) - 1 > shared:
            close(stack.pop(), stack[-1])
        for end in range((shared + 1) * TURN, len(path) + 1, TURN):
            stack.append(_Node(path[:end], known.get(path[:end])))
        top = stack[-1]
        top.convs += 1
        top.ends.append(key)
        top.least = key if top.least is None else min(top.least, key)
    while stack:
        close(stack.pop(), stack[-1] if stack else None)
    return done


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose parts come in order; no more than one batch of them is held."""
    node, running = None, hashlib.sha256()
    for batch in batches:
        done = []
        for number, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if number != node:
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = number, hashlib.sha256(ids.encode())
            else:
                running.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.int32()), "ends": [d for _, d in done] or pa.array([], pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int32()), "ends": [running.hexdigest()]})


def _rolled_up(parts: list, known: dict[bytes, int]) -> list[tuple]:
    """The skeleton's finished nodes from the sums of their parts: each adds itself to its parent, deepest first."""
    prefixes = sorted(known, key=known.get)
    totals = {r["node"]: [r["least"], r["convs"], r["children"], r["leaves"], r["saved"]] for r in parts}
    parents = {k: known[path[:-TURN]] for path, k in known.items() if path}
    for k in sorted(totals, reverse=True):
        own = totals[k]
        own[3] = own[3] or 1
        if k in parents:
            own[4] += (own[1] - 1) * int.from_bytes(prefixes[k][-4:], "big")
            above = totals[parents[k]]
            above[0] = min(x for x in (above[0], own[0]) if x is not None)
            above[1:] = [above[1] + own[1], above[2] + 1, above[3] + own[3], above[4] + own[4]]
    return [
        (k, own[0], len(prefixes[k]) // TURN, totals[parents[k]][0] if k in parents else None, *own[1:])
        for k, own in totals.items()
    ]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``), from the empty one on.

    A node is named by ``conv_id``, its smallest member, and ``depth``, its turns.
    ``parent_conv_id`` names its parent (null for the root); ``n_convs``
    counts the conversations that begin so, ``n_children`` the longer openings by one turn and
    ``n_leaves`` the openings below or at the node that nothing continues. ``saved_tokens``
    are the words that need no second reading if each turn below the node is read once.
    ``ends_sha256`` is the digest of the ids that end here, ascending and joined by commas.

    Turns are ordered by ``turn``, null first, then by role and a hash of the text. Null roles and texts are
    empty, repeated rows are repeated turns, null ids take no part, and other columns
    are ignored. ``conversations`` may name ids that have no turns. No
    conversations give no rows. One conversation's path, 20 bytes a turn, must fit in a task.
    """
    spark = turns.sparkSession
    found = written(paths(turns, conversations), "paths")
    total = found.agg(F.count("*").alias("convs"), F.sum("turns").alias("turns")).first()
    shards = max(1, -(-(total["turns"] or 0) // SHARD))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    sample = found.where(chance < SAMPLED * shards / max(1, total["convs"])).select("path", "id").collect() if shards > 1 else []
    points = splitters([(bytes(r["path"]), r["id"]) for r in sample], shards)
    known = skeleton(points)
    shared = spark.sparkContext.broadcast((points, known))

    @F.arrow_udf("int")
    def shard_of(path: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array([bisect_right(shared.value[0], row) for row in zip(path.to_pylist(), key.to_pylist())], pa.int32())

    def grow(key: tuple, rows: pa.Table) -> pa.Table:
        nodes = shard_nodes(list(zip(rows["path"].to_pylist(), rows["id"].to_pylist())), shared.value[1], key[0].as_py())
        return pa.table([pa.array(column, field.type) for column, field in zip(zip(*nodes), fields)], schema=fields)

    fields = pa.schema([
        (name, {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[kind]) for name, kind in (c.split() for c in ROWS.split(", "))
    ])
    nodes = written(found.withColumn("shard", shard_of("path", "id")).groupBy("shard").applyInArrow(grow, ROWS), "trie-nodes")
    split = nodes.where("node is not null")
    parts = split.where("part is null").groupBy("node").agg(
        F.min("conv_id").alias("least"), *[F.sum(c).alias(n) for c, n in (
            ("n_convs", "convs"), ("n_children", "children"), ("n_leaves", "leaves"), ("saved_tokens", "saved"))],
    )
    measures = "parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
    upper = spark.createDataFrame(_rolled_up(parts.collect(), known), f"node int, conv_id bigint, depth bigint, {measures}")
    ends = (
        split.where("part is not null").repartition("node").sortWithinPartitions("node", "shard", "part")
        .select("node", "ends").mapInArrow(_digests, "node int, ends string")
    )
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    upper_rows = upper.join(ends, "node", "left").select(*names, F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    above = upper.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("above"))
    lower_rows = (
        nodes.where("node is null").join(F.broadcast(above), "parent_node", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*names, F.col("ends").alias("ends_sha256"))
    )
    return upper_rows.unionByName(lower_rows)
