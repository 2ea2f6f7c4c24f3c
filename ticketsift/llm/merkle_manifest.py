"""A Merkle tree over the rows of a table, and the version of it that each changed row leads to.

Every group of rows has a tree of its own, and a tree over the groups' roots joins them. A node is the
SHA-256 of up to 16 consecutive nodes below it. Nodes never change: a changed row creates a version of
the tree that copies only the row's ancestors and shares all other nodes with the original.

The tree is built in rounds. A round cuts the nodes of each tree into aligned blocks of 4,096, which
become one node each, so a block fits in a task whatever the size of its group, and few rounds
reach the root. On the way back down, each block is told which nodes lie beside its ancestors
and continues its rows' versions through them up to the root.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketsift.session import shared_dir

FAN_OUT, ROUND_LEVELS = 16, 3
BLOCK = FAN_OUT ** ROUND_LEVELS
TASK_NODES = 4 * BLOCK
HEX = 64  # characters of a digest
PATH = "array<struct<slot: int, run: string>>"
PATHS = f"tree string, position long, subroot string, path {PATH}"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 over all values, each as its length in UTF-8 bytes, a colon and the value; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Block:
    """The subtree over some consecutive nodes of one level."""

    def __init__(self, nodes: list[str], levels: int):
        self.runs = []
        for _ in range(levels):
            self.runs.append(["".join(nodes[i:i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)])
            nodes = [digest(run) for run in self.runs[-1]]
        self.root = nodes[0]

    def path(self, node: int) -> list[tuple[int, str]]:
        """From the node up: its place in its run, and the run's digests in one text."""
        steps = []
        for runs in self.runs:
            node, slot = divmod(node, FAN_OUT)
            steps.append((slot, runs[node]))
        return steps


def siblings(path: list[tuple[int, str]]) -> str:
    return "".join(run[:slot * HEX] + run[slot * HEX + HEX:] for slot, run in path)


def copy_path(node: str, path: list[tuple[int, str]]) -> list[str]:
    """The nodes of a version in which ``node`` stands at the beginning of ``path``: itself and its new ancestors."""
    copied = [node]
    for slot, run in path:
        copied.append(digest(run[:slot * HEX] + copied[-1] + run[slot * HEX + HEX:]))
    return copied


def _levels(size: int) -> int:
    """How many levels one round adds over ``size`` nodes."""
    levels = 0
    while size > 1 and levels < ROUND_LEVELS:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def _blocks(nodes: pa.Table) -> Iterator[tuple[pa.Table, Block]]:
    """The blocks among a task's nodes, each with its rows in order."""
    nodes = nodes.sort_by([("tree", "ascending"), ("position", "ascending")])
    tree = nodes["tree"].combine_chunks().dictionary_encode()
    tree = (tree.combine_chunks() if isinstance(tree, pa.ChunkedArray) else tree).indices.to_numpy()
    number = nodes["position"].to_numpy() // BLOCK
    starts = np.flatnonzero((np.diff(tree, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0))
    for start, stop in zip(starts, [*starts[1:], len(nodes)], strict=True):
        rows = nodes.slice(start, stop - start)
        yield rows, Block(rows["digest"].to_pylist(), _levels(rows["size"][0].as_py()))


def _block_roots(nodes: pa.Table) -> pa.Table:
    roots = [(rows["tree"][0].as_py(), rows["position"][0].as_py() // BLOCK, -(-rows["size"][0].as_py() // BLOCK), block.root)
             for rows, block in _blocks(nodes)]
    return pa.table(dict(zip(("tree", "position", "size", "digest"), map(list, zip(*roots, strict=True)), strict=True)))


def _above(nodes: pa.Table, blocks: pa.Table) -> Iterator[tuple[pa.Table, Block, list[tuple[int, str]], str]]:
    """The blocks among ``nodes`` with the path above each and the root of its group."""
    known = {(r["tree"], r["position"]): ([(s["slot"], s["run"]) for s in r["path"]], r["subroot"]) for r in blocks.to_pylist()}
    for rows, block in _blocks(nodes):
        yield rows, block, *known[rows["tree"][0].as_py(), rows["position"][0].as_py() // BLOCK]


def _node_paths(nodes: pa.Table, blocks: pa.Table) -> pa.Table:
    """The path above each node. Roots of groups, which have a ``key``, become the trees of their group again."""
    out = []
    for rows, block, above, subroot in _above(nodes, blocks):
        for i, row in enumerate(rows.to_pylist()):
            path = [{"slot": slot, "run": run} for slot, run in block.path(i) + above]
            place = (row["key"], 0, row["digest"]) if "key" in row else (row["tree"], row["position"], subroot)
            out.append(dict(zip(("tree", "position", "subroot"), place, strict=True), path=path))
    return pa.Table.from_pylist(out, pa.schema([
        ("tree", pa.string()), ("position", pa.int64()), ("subroot", pa.string()),
        ("path", pa.list_(pa.struct([("slot", pa.int32()), ("run", pa.string())])))]))


def _versions(nodes: pa.Table, blocks: pa.Table) -> pa.Table:
    """For each leaf the digest of its siblings, the root it leads to, and the nodes it copied if it changed."""
    done, columns = [], {"subroot": [], "proof": [], "folded": [], "copied": []}
    for rows, block, above, subroot in _above(nodes, blocks):
        shared = siblings(above)
        for i, (leaf, changed) in enumerate(zip(rows["digest"].to_pylist(), rows["changed"].to_pylist(), strict=True)):
            path = block.path(i)
            version = copy_path(changed or leaf, path + above)
            for values, value in zip(columns.values(), (subroot, digest(siblings(path) + shared), version[-1], version if changed else None),
                                     strict=True):
                values.append(value)
        done.append(rows.select(["key", "digest"]))
    table = pa.concat_tables(done)
    for name, values in columns.items():
        table = table.append_column(name, pa.array(values, pa.list_(pa.string()) if name == "copied" else pa.string()))
    return table


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _number(rows: DataFrame, folder: str) -> DataFrame:
    """Append ``position`` (from 0, by ``key`` and ``digest``) in its ``tree`` and the tree's ``size``.

    The rows are stored in order, so a later scan finds the same positions; to number them, only the counts of
    each file's rows of each tree are brought together.
    """
    order = ["tree", F.asc_nulls_first("key"), "digest"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    stored = _store(placed, folder).withColumn("part", F.shiftright("place", 33))
    runs = stored.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
                       F.sum("rows").over(tree).alias("size"))
    return stored.join(runs, ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift")).drop("place", "part", "shift")


class Forest:
    """Trees over numbered nodes (``tree, position, size, digest``), built and walked down in rounds."""

    def __init__(self, nodes: DataFrame, folder: str):
        self.rounds, self.tasks = [nodes], []
        total, largest = nodes.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
        while not self.tasks or largest > 1:
            self.tasks.append(max(1, -(-total // TASK_NODES)))
            roots = self._dealt(len(self.rounds) - 1).groupBy("task").applyInArrow(
                _block_roots, "tree string, position long, size long, digest string")
            self.rounds.append(_store(roots, f"{folder}/round-{len(self.rounds)}"))
            total, largest = self.rounds[-1].count(), -(-largest // BLOCK)
        self.roots = self.rounds[-1]

    def _task(self, number: int, block: Column) -> Column:
        return F.pmod(F.xxhash64("tree", block), F.lit(self.tasks[number])).alias("task")

    def _dealt(self, number: int) -> DataFrame:
        return self.rounds[number].select("*", self._task(number, F.floor(F.col("position") / BLOCK)))

    def leaves(self, above: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``function`` to the leaves of some blocks and the paths above these, given those above the roots."""
        for number in range(len(self.rounds) - 2, -1, -1):
            step, columns = (function, schema) if number == 0 else (_node_paths, PATHS)
            blocks = above.select("*", self._task(number, F.col("position"))).groupBy("task")
            above = self._dealt(number).groupBy("task").cogroup(blocks).applyInArrow(step, columns)
        return above


def check_rows(docs: DataFrame, received: Mapping[str, str], fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
               id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """Build the tree over ``docs`` and check what was received of each row against its root.

    ``received`` names, for some of the ``fields``, the column that holds the received value. Returns for every
    row the id, its ``leaf``, the root of its group (``subroot``) and of all (``root``), ``proof_sha256`` (over the
    digests beside its ancestors, from the leaf up), ``folded_root`` (where the received row leads to), ``verified`` (whether that is
    the root) and ``copied`` (a changed row's version: its new leaf and ancestors; null for other rows).

    Leaves are ordered by the long id, then by digest; rows that repeat are leaves of their own. Nulls are values
    like any other: rows without a group form one, and groups are ordered by their UTF-8 bytes, null first.
    """
    folder = f"{shared_dir(docs.sparkSession)}/manifest-{uuid.uuid4().hex}"
    tree = F.coalesce(F.concat(F.lit("="), docs[group_col].cast("string")), F.lit(""))
    changed = reduce(or_, [~docs[f].eqNullSafe(docs[r]) for f, r in received.items()], F.lit(False))
    leaves = _store(docs.select(
        tree.alias("tree"), docs[id_col].cast("long").alias("key"), row_digest([docs[f] for f in fields]).alias("digest"),
        F.when(changed, row_digest([docs[received.get(f, f)] for f in fields])).alias("changed")), f"{folder}/leaves")
    groups = Forest(_number(leaves, f"{folder}/ordered"), f"{folder}/groups")
    whole = Forest(_number(groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), f"{folder}/subroots"),
                   f"{folder}/whole")
    root = whole.roots.first()
    top = whole.roots.select("tree", "position", F.lit(None).cast("string").alias("subroot"), F.array().cast(PATH).alias("path"))
    above = whole.leaves(top, _node_paths, PATHS)
    versions = groups.leaves(above, _versions, (
        "key long, digest string, subroot string, proof string, folded string, copied array<string>"))
    root = F.lit(root["digest"] if root else None)
    return versions.select(F.col("key").alias(id_col), F.col("digest").alias("leaf"), "subroot", root.alias("root"), F.col("proof").alias("proof_sha256"),
                           F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified"), "copied")
