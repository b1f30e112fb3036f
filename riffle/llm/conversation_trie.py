"""The prefix trie of conversations, with totals of every subtree.

A node is a distinct sequence of first turns.  It belongs to its member with
the smallest id, so the nodes of one owner form a chain down the trie, and the
chains form a tree of their own: a chain hangs from a node of another one.
Subtree totals are passed upwards in that tree by time-forward processing.
Inside a shard chains are sorted in reverse level order, so that all children
come before their parent; each leaves its totals for the parent in a priority
queue that spills to shared storage.  A shard is the part of the trie below one
beginning of moderate size; what leaves the shards is summed per parent, and
the few chains between them are processed in the same way.

A conversation, a turn or a beginning that holds much of the table is spread
over many tasks: running sums carry on from one sorted partition to the next.
"""

from __future__ import annotations

import hashlib
import heapq
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm.storage import new_folder, stored
from riffle.llm.textarrays import map_batches
from riffle.sources.tables import read_table

#: Waiting totals that a queue keeps in memory.
QUEUE = 200_000
#: Members of a beginning that one shard may hold, and the longest beginning that cuts a shard.
SHARD_MEMBERS = 100_000
SHARD_DEPTH = 8
#: Turns of the group's first conversation that others start with at most, and the size of a group of ids.
SHARED_TURNS = 5
GROUP = 100
#: Ids that are joined into one text before they are hashed.
IDS = 50_000


def running(rows: DataFrame, group: str, order: list[Column], sums: list[str], xors: list[str] = [], keep: list[Column] | None = None) -> DataFrame:
    """``rows`` with the columns of ``sums`` and ``xors`` accumulated within each group, in order.

    Rows are sorted over all partitions, and a partition's first group carries
    on where the one before ended; only one row per partition reaches the driver.
    ``keep`` replaces the columns once the order is settled.
    """
    values = [*sums, *xors]
    operations = [np.add] * len(sums) + [np.bitwise_xor] * len(xors)
    inverse = [np.subtract] * len(sums) + [np.bitwise_xor] * len(xors)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = batch = None
        carried = [np.int64(0)] * len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch[group].to_numpy()
            first = int(groups[0]) if first is None else first
            starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            sizes = np.diff(np.r_[starts, len(groups)])
            out = {name: batch[name] for name in batch.schema.names}
            for i, (name, add, take) in enumerate(zip(values, operations, inverse)):
                own = batch[name].to_numpy()
                total = add.accumulate(own)
                before = take(total[starts], own[starts])
                if groups[0] == last:
                    before[0] = take(before[0], carried[i])
                total = take(total, np.repeat(before, sizes))
                carried[i] = total[-1]
                out[name] = pa.array(total)
            last = int(groups[-1])
            out["first"] = pa.nulls(len(groups), pa.int64())
            yield pa.RecordBatch.from_pydict(out)
        if first is not None:
            end = {name: batch[name].slice(0, 1) for name in batch.schema.names}
            end |= {group: pa.array([last]), "first": pa.array([first])} | {name: pa.array([c]) for name, c in zip(values, carried)}
            yield pa.RecordBatch.from_pydict(end)

    keys = [F.col(group), *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(*(keep or rows.columns), F.spark_partition_id().alias("part"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema)
    local = stored(ordered.mapInArrow(accumulate, f"{schema}, first long"))
    carries, open_group, total = [], None, []
    for end in local.where("first is not null").select("part", "first", group, *values).orderBy("part").collect():
        if end["first"] == open_group:
            carries.append((end["part"], open_group, *map(int, total)))
        continues = end["first"] == end[group] == open_group
        own = [np.int64(end[v]) for v in values]
        total = [add(a, b) for add, a, b in zip(operations, total, own)] if continues else own
        open_group = end[group]
    names = [f"carried_{v}" for v in values]
    carry = rows.sparkSession.createDataFrame(carries, ", ".join(f"{n} long" for n in ["part", group, *names]))
    joined = local.where("first is null").join(F.broadcast(carry), ["part", group], "left")
    carried = {n: F.coalesce(F.col(n), F.lit(0)) for n in names}
    new = {v: F.col(v) + carried[f"carried_{v}"] for v in sums} | {v: F.col(v).bitwiseXOR(carried[f"carried_{v}"]) for v in xors}
    return joined.select(*(new[c].alias(c) if c in new else F.col(c) for c in ordered.columns if c != "part"))


def rebuilt_turns(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(turns, conversations) after each conversation took over its group's first turns.

    Turns have conv, depth from 1, two hashes of their place and content, and
    chars; conversations are the ids, also of those that have no turn left.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), F.lit(1).cast("long").alias("at"), "turn", role.alias("role"), text.alias("text")
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    content = [F.xxhash64("role", "text").alias("a"), F.xxhash64("text", F.lit(7), "role").alias("b"), F.length("text").cast("long").alias("chars")]
    placed = running(turns, "conv", order, ["at"], keep=["conv", "at", *content])
    shared = F.crc32(F.col("conv").cast("string")) % (SHARED_TURNS + 1)
    heads = (
        placed.where((F.col("at") <= SHARED_TURNS) & (F.col("conv") % GROUP == 0))
        .groupBy(F.col("conv").alias("base"))
        .agg(F.sort_array(F.collect_list(F.struct("at", "a", "b", "chars"))).alias("head"))
    )
    convs = (
        placed.where("at = 1")
        .select("conv", shared.alias("shared"), (F.col("conv") - F.col("conv") % GROUP).alias("base"))
        .join(heads, "base", "left")
        .select("conv", F.expr("slice(coalesce(head, array()), 1, cast(shared as int))").alias("head"), "shared")
        .withColumn("missing", F.col("shared") - F.size("head"))
    )
    taken = convs.select("conv", F.explode("head").alias("t")).select("conv", F.col("t.at").alias("depth"), "t.a", "t.b", "t.chars")
    short = convs.where("missing > 0").select("conv", "missing")
    own = (
        placed.where(F.col("at") > shared)
        .join(short, "conv", "left")
        .select("conv", (F.col("at") - F.coalesce("missing", F.lit(0))).alias("depth"), "a", "b", "chars")
    )
    turns = taken.unionByName(own).select("conv", "depth", F.xxhash64("depth", "a").alias("a"), F.xxhash64("b", "depth").alias("b"), "chars")
    return turns, convs.select("conv")


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node (x, y) the SHA-256 of the ids in ``ends`` (x, y, conv), ascending and comma-joined.

    Ids are first joined into pieces of text over sorted partitions, so that
    the task which hashes a node reads few rows, one piece at a time.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, IDS):
                rows = batch.slice(lo, IDS)
                x, y, conv = (rows[c].to_numpy() for c in ("x", "y", "conv"))
                starts = np.flatnonzero(np.r_[True, (x[1:] != x[:-1]) | (y[1:] != y[:-1])])
                ids = [",".join(map(str, conv[a:b].tolist())) for a, b in zip(starts, np.r_[starts[1:], len(x)])]
                yield pa.RecordBatch.from_arrays([pa.array(x[starts]), pa.array(y[starts]), pa.array(conv[starts]), pa.array(ids, pa.string())], ["x", "y", "conv", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch[c].to_pylist() for c in ("x", "y", "ids"))):
                if (x, y) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (x, y), hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, state.hexdigest())))], schema)

    names = ["x", "y", "ends_sha256"]
    schema = pa.schema(list(zip(names, (pa.int64(), pa.int64(), pa.string()))))
    pieces = ends.repartitionByRange("x", "y", "conv").sortWithinPartitions("x", "y", "conv").mapInArrow(join_ids, "x long, y long, conv long, ids string")
    return pieces.repartition("x", "y").sortWithinPartitions("x", "y", "conv").mapInArrow(digest, "x long, y long, ends_sha256 string")


class SpillingQueue:
    """Tuples of four integers, smallest first; beyond ``limit`` they wait in sorted files below ``folder``."""

    def __init__(self, folder: str, limit: int = QUEUE):
        self.folder, self.limit = folder, limit
        self.waiting: list[tuple[int, int, int, int]] = []
        self.files: list[tuple[tuple[int, int, int, int], int, Iterator]] = []

    def push(self, entry: tuple[int, int, int, int]) -> None:
        heapq.heappush(self.waiting, entry)
        if len(self.waiting) > self.limit:
            run = self._spilled(sorted(self.waiting))
            heapq.heappush(self.files, (next(run), id(run), run))
            self.waiting = []

    def _spilled(self, entries: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
        storage, path = fs.FileSystem.from_uri(self.folder)
        storage.create_dir(path)
        path = f"{path}/{uuid.uuid4().hex}"
        table = pa.table(list(zip(*entries)), names=list("abcd"))
        with storage.open_output_stream(path) as out, pa.ipc.new_stream(out, table.schema) as writer:
            writer.write_table(table, max_chunksize=1 << 14)
        del entries, table
        with storage.open_input_stream(path) as source:
            for batch in pa.ipc.open_stream(source):
                yield from zip(*(c.to_pylist() for c in batch.columns))
        storage.delete_file(path)

    def pop(self, key: tuple[int, int]) -> Iterator[tuple[int, int, int, int]]:
        """Remove and return the entries that begin with ``key``, which none precede."""
        while self.waiting and self.waiting[0][:2] == key:
            yield heapq.heappop(self.waiting)
        while self.files and self.files[0][0][:2] == key:
            entry, number, run = self.files[0]
            yield entry
            following = next(run, None)
            if following is None:
                heapq.heappop(self.files)
            else:
                heapq.heapreplace(self.files, (following, number, run))


def pass_totals_up(chains: DataFrame, limit: int = QUEUE) -> DataFrame:
    """conv, leaves and saved of each chain with all chains of its shard below it.

    ``chains`` has shard, conv, top (its level), parent and parent_top (null
    where the parent is in no shard or another), leaves and saved (its own).
    """
    folder = new_folder(chains.sparkSession)

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(folder, limit)
        for batch in batches:
            leaves, saved = [], []
            for conv, top, parent, parent_top, own_leaves, own_saved in zip(*(c.to_pylist() for c in batch.columns[1:])):
                for _, _, more_leaves, more_saved in queue.pop((-top, conv)):
                    own_leaves, own_saved = own_leaves + more_leaves, own_saved + more_saved
                if parent is not None:
                    queue.push((-parent_top, parent, own_leaves, own_saved))
                leaves.append(own_leaves)
                saved.append(own_saved)
            yield pa.RecordBatch.from_arrays([batch["conv"], pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())], ["conv", "leaves", "saved"])

    rows = chains.select("shard", "conv", "top", "parent", "parent_top", "leaves", "saved")
    return rows.repartition("shard").sortWithinPartitions("shard", F.desc("top"), "conv").mapInArrow(process, "conv long, leaves long, saved long")


def chain_totals(chains: DataFrame, turns: DataFrame, nodes: DataFrame, shard_members: int = SHARD_MEMBERS) -> DataFrame:
    """``chains`` (conv, top, parent, leaves, saved) with leaves and saved of their whole subtrees.

    A shard is named by the shortest beginning of a conversation that at most
    ``shard_members`` others have.  Chains that begin at or above it are shard
    roots; so are their parents, and those with shard roots below them lie on a
    beginning of more members, of which there are few.
    """
    crowded = nodes.where((F.col("depth") <= SHARD_DEPTH) & (F.col("n_convs") > shard_members)).select("x", "y", F.lit(True).alias("crowded"))
    beginning = F.struct(F.coalesce("crowded", F.lit(False)), F.when(F.col("crowded"), -F.col("depth")).otherwise(F.col("depth")).alias("order"), "depth", "x")
    shards = (
        turns.where(F.col("depth") <= SHARD_DEPTH)
        .join(F.broadcast(crowded), ["x", "y"], "left")
        .groupBy("conv")
        .agg(F.min(beginning).alias("cut"))
        .select("conv", F.col("cut.x").alias("shard"), F.col("cut.depth").alias("cut"))
    )
    tops = chains.select(F.col("conv").alias("parent"), F.col("top").alias("parent_top"))
    levelled = stored(
        chains.join(tops, "parent", "left")
        .join(shards, "conv", "left")
        .withColumn("is_root", F.col("top") <= F.coalesce("cut", F.lit(0)))
        .withColumn("shard", F.coalesce("shard", F.lit(0)))
    )
    inner = F.when(~F.col("is_root"), F.col("parent"))
    inside = stored(pass_totals_up(levelled.withColumn("parent", inner)))
    own = ["leaves", "saved"]
    roots = levelled.where("is_root and parent is not null").select("conv", "parent").join(inside, "conv")
    received = roots.groupBy(F.col("parent").alias("conv")).agg(*(F.sum(c).alias(c) for c in own))
    between = levelled.drop(*own).join(received, "conv").withColumn("shard", F.lit(0))
    above = pass_totals_up(between).select("conv", *(F.col(c).alias(f"more_{c}") for c in own))
    total = inside.join(above, "conv", "left").select("conv", *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in own))
    return chains.drop(*own).join(total, "conv")


def conversation_trie(conversations: DataFrame, shard_members: int = SHARD_MEMBERS) -> DataFrame:
    """All nodes of the trie of ``conversations`` (conv_id, turn, role, text).

    Turns are ordered by turn, null first, then by role and text; repeated rows
    are turns of their own, a null role or text is an empty one, and rows with a
    null conv_id are left out.  Conversation c then takes over the first
    ``crc32(c) % 6`` turns of the one whose id begins its hundred, in place of
    as many of its own.

    Returns per distinct beginning conv_id (its smallest member), depth,
    parent_conv_id, n_convs (members), n_children, n_leaves, saved_tokens (the
    characters below and in it that are shared), and ends_sha256 over the ids of
    members that end there.  The root has depth 0; an empty table has no nodes.
    """
    turns, convs = rebuilt_turns(conversations)
    keyed = turns.select("conv", "depth", F.col("a").alias("x"), F.col("b").alias("y"), "a", "b", "chars")
    turns = running(keyed, "conv", [F.col("depth")], [], ["x", "y"])
    # A turn's beginning without the turn itself is its parent's.
    above = [F.min(F.col(x).bitwiseXOR(F.col(a))).alias(f"above_{x}") for x, a in (("x", "a"), ("y", "b"))]
    below = turns.groupBy("x", "y").agg(
        F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.min("chars").alias("chars"), *above
    )
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = convs.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        zero.alias("x"), zero.alias("y"), "conv", zero.alias("depth"), "n_convs", zero.alias("chars"), none.alias("above_x"), none.alias("above_y")
    )
    nodes = stored(below.unionByName(root))
    last = turns.groupBy("conv").agg(F.max_by(F.struct("x", "y"), "depth").alias("end"))
    ends = convs.join(last, "conv", "left").select(F.coalesce("end.x", zero).alias("x"), F.coalesce("end.y", zero).alias("y"), "conv")
    children = nodes.where("depth > 0").groupBy(F.col("above_x").alias("x"), F.col("above_y").alias("y")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("x").alias("above_x"), F.col("y").alias("above_y"), F.col("conv").alias("parent"))
    described = stored(
        nodes.join(children, ["x", "y"], "left")
        .join(end_digests(ends), ["x", "y"], "left")
        .join(parents, ["above_x", "above_y"], "left")
        .select(
            "conv", "depth", "parent", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
            F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaves"),
            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
    chains = described.groupBy("conv").agg(
        F.min("depth").alias("top"), F.max(F.when(F.col("parent") != F.col("conv"), F.col("parent"))).alias("parent"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )
    hanging = (
        chain_totals(chains, turns, nodes, shard_members)
        .where("parent is not null")
        .groupBy(F.col("parent").alias("conv"), (F.col("top") - 1).alias("depth"))
        .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    )
    steps = described.join(hanging, ["conv", "depth"], "left").select(
        *(c for c in described.columns if c not in ("leaves", "saved")), *((F.col(c) + F.coalesce(f"more_{c}", zero)).alias(c) for c in ("leaves", "saved"))
    )
    return running(steps, "conv", [F.desc("depth")], ["leaves", "saved"]).select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), "ends_sha256",
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations."""
    return conversation_trie(read_table(spark, folder, "conversations"))
