"""The prefix trie of a conversation table: which openings are shared, and by how many.

A node is a distinct sequence of first turns.  Conversations are sorted by the
digests of their turns, so the members of every node lie next to each other, and
the turns that two neighbours share (their LCP) tell where nodes begin and end.

1. Each partition of the sorted table builds a forest: a union-find over the
   edges between neighbours, deepest LCP first, makes a branching node of every
   merge.  Members of a component are neighbours too, so its two ends are all
   that a merge must look up, and all merges of one depth happen at once.
2. Nodes that reach a partition's edge are contracted to their sums, found again
   by the partition where they begin, and merged across the boundaries.

Only digests, word counts and ids are sorted; texts stay behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.session import freeze, scratch_path

#: Bytes of a turn in the sort key: its digest, then its number of words.
DIGEST_BYTES, TURN_BYTES = 16, 20
TURNS_PER_FOREST = 200_000
WORD = r"[^\x20\x09-\x0D]+"
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
#: ``top`` is the first partition of a node that crosses a boundary; ``ends`` then holds ids instead of a digest.
NODES = (
    "part int, top int, depth long, conv_id long, parent_top int, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
)


def _keys(conversations: DataFrame, id_col: str, turns_col: str) -> DataFrame:
    """(conv_id, key): turns as fixed-size entries, so that keys sort by turns and prefixes come first."""

    def entry(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
        return F.concat(F.substring(digest, 1, 2 * DIGEST_BYTES), F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("long")), 8, "0"))

    turns = F.coalesce(F.transform(turns_col, entry), F.array().cast("array<string>"))
    return conversations.select(F.col(id_col).cast("long").alias("conv_id"), F.unhex(F.array_join(turns, "")).alias("key")).where(
        "conv_id IS NOT NULL"
    )


def _edge_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First and last key of a partition."""
    first = last = None
    for batch in batches:
        if len(batch):
            first = batch.iloc[0] if first is None else first
            last = batch.iloc[-1]
    if first is not None:
        yield pd.DataFrame({"part": [first["part"]], "first": [first["key"]], "last": [last["key"]]})


def _boundaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns that each partition shares with the one before it (-1 for the first), and turns that run through it.

    A node crosses a whole partition only if it holds its first and last rows and the last one before them.
    """
    before = None
    for batch in batches:
        shared, through = [], []
        for first, last in zip(batch["first"], batch["last"]):
            shared.append(-1 if before is None else _common(before, first))
            through.append(min(shared[-1], _common(first, last)))
            before = last
        yield pd.DataFrame({"part": batch["part"], "shared": shared, "through": through})


def _common(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))
    return int(differ[0] if len(differ) else size) // TURN_BYTES


def _shared_turns(turns: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """LCP of each conversation with the one before it; 0 for the first."""
    shared = np.zeros(len(sizes), np.int64)
    alive, depth = np.arange(1, len(sizes)), 0
    while len(alive):
        alive = alive[np.minimum(sizes[alive - 1], sizes[alive]) > depth]
        alive = alive[(turns[begin[alive - 1] + depth] == turns[begin[alive] + depth]).all(axis=1)]
        depth += 1
        shared[alive] = depth
    return shared


def branching_nodes(sizes: np.ndarray, shared: np.ndarray, ids: np.ndarray) -> dict[str, np.ndarray]:
    """Forest of sorted neighbours: ``left``, ``right``, ``depth``, ``parent``, ``low`` (smallest id), ``forks``.

    The first nodes are the conversations themselves.  A node stands for all
    depths below its parent's down to its own; ``forks`` counts the children
    that begin after its first member.
    """
    n = len(sizes)
    first, last, node = np.arange(n), np.arange(n), np.arange(n)
    found = {"left": [first.copy()], "right": [first.copy()], "depth": [sizes], "low": [ids], "forks": [np.zeros(n, np.int64)]}
    parent, low = np.full(2 * n, -1), np.concatenate([ids, np.zeros(n, ids.dtype)])
    edges = np.argsort(-shared[1:], kind="stable") + 1
    made = n
    for level in np.split(edges, np.flatnonzero(np.diff(shared[edges])) + 1) if n > 1 else ():
        depth = shared[level[0]]
        # An edge whose left component begins at the edge before it joins the same merge.
        new = np.ones(len(level), bool)
        new[1:] = first[level[1:] - 1] != level[:-1]
        heads = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        left, right = first[level[heads] - 1], last[level[np.append(heads[1:], len(level)) - 1]]
        names = made + np.arange(len(heads))
        children, of = np.concatenate([node[left], node[level]]), np.concatenate([names, names[group]])
        parent[children] = of
        low[names] = low[node[left]]
        np.minimum.at(low, of, low[children])
        node[left], first[right], last[left] = names, left, right
        forks = np.bincount(group[sizes[level] > depth], minlength=len(heads))
        for name, value in (("left", left), ("right", right), ("depth", np.full(len(heads), depth)), ("low", low[names]), ("forks", forks)):
            found[name].append(value)
        made += len(heads)
    return {name: np.concatenate(values) for name, values in found.items()} | {"parent": parent[:made]}


def _forest(rows: pd.DataFrame, at: int, bounds: np.ndarray) -> pd.DataFrame:
    """All nodes of one partition, the ``at``-th of those that have rows, as ``NODES``."""
    parts, edges, through = bounds
    ids = rows["conv_id"].to_numpy(np.int64)
    entries = np.frombuffer(b"".join(rows["key"]), np.uint8).reshape(-1, TURN_BYTES)
    sizes = rows["key"].str.len().to_numpy(np.int64) // TURN_BYTES
    begin = np.cumsum(sizes) - sizes
    words = np.concatenate([[0], np.cumsum(entries[:, DIGEST_BYTES:].copy().view(">u4").ravel().astype(np.int64))])
    shared = _shared_turns(entries[:, :DIGEST_BYTES].copy().view(np.uint64), begin, sizes)
    before, after = edges[at], edges[at + 1] if at + 1 < len(edges) else -1
    nodes = branching_nodes(sizes, shared, ids)
    shared[0] = max(before, 0)

    # One row for each depth that a node stands for.
    above = np.where(nodes["parent"] < 0, -1, nodes["depth"][nodes["parent"]])
    spans = nodes["depth"] - above
    of = np.repeat(np.arange(len(spans)), spans)
    depth = np.repeat(nodes["depth"], spans) - (np.arange(len(of)) - np.repeat(np.cumsum(spans) - spans, spans))
    left, right, deepest = nodes["left"][of], nodes["right"][of], depth == nodes["depth"][of]

    # Turns that run through all of the partitions before this one, back to each; negative, so that it ascends.
    running = -np.minimum.accumulate(through[:at][::-1])

    def tops(left: np.ndarray, right: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Number of the partition where a node that crosses a boundary begins; -1 for others."""
        here = np.where((right == len(ids) - 1) & (depth <= after), at, -1)
        return np.where((left == 0) & (depth <= before), at - 1 - np.searchsorted(running, -depth, side="right"), here)

    top = tops(left, right, depth)
    begins = (left > 0) | (depth > before)
    parent = np.where(depth - 1 > above[of], of, nodes["parent"][of])
    parent_top = np.where(depth > 0, tops(nodes["left"][parent], nodes["right"][parent], depth - 1), -1)

    # Shared words counted once per neighbour, less those of the path above the node.
    path = words[begin[left] + np.maximum(depth - 1, 0)] - words[begin[left]]
    common = np.concatenate([[0], np.cumsum(words[begin + shared] - words[begin])])
    members = right - left + 1
    saved = common[right + 1] - common[left + begins] - (members - begins) * path
    leaf = np.append(shared[1:], after) < sizes
    leaves = np.concatenate([[0], np.cumsum(leaf)])
    starts_child = (sizes[left] > depth) & (begins | (shared[0] == depth))

    ends = np.full(len(of), None, object)
    run_end = np.append(np.flatnonzero((shared[1:] != sizes[1:]) | (sizes[1:] != sizes[:-1])) + 1, len(ids))
    closing = np.flatnonzero(deepest & (sizes[left] == depth))
    stops = run_end[np.searchsorted(run_end, left[closing], side="right")]
    texts = ids.astype(str)
    for k, a, b, crosses in zip(closing.tolist(), left[closing].tolist(), stops.tolist(), (top[closing] >= 0).tolist()):
        members_text = ",".join(texts[a:b])
        ends[k] = members_text if crosses else hashlib.sha256(members_text.encode()).hexdigest()

    def names(tops: np.ndarray) -> pd.Series:
        return pd.Series(parts[tops], dtype="Int32").mask(tops < 0)

    return pd.DataFrame(
        {
            "part": np.full(len(of), parts[at]),
            "top": names(top),
            "depth": depth,
            "conv_id": nodes["low"][of],
            "parent_top": names(parent_top),
            "parent_conv_id": pd.Series(nodes["low"][parent], dtype="Int64").mask((parent_top >= 0) | (depth == 0)),
            "n_convs": members,
            "n_children": np.where(deepest, nodes["forks"][of], 0) + starts_child,
            "n_leaves": leaves[right + 1] - leaves[left],
            "saved_tokens": saved,
            "ends": ends,
        }
    )


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the parts of each crossing node, sorted by node and partition; ids stream into the digest."""
    held, digest, any_ends = None, hashlib.sha256(), False
    rows = []
    for batch in batches:
        for row in batch.astype(object).to_dict("records"):
            if held is not None and (held["top"], held["depth"]) == (row["top"], row["depth"]):
                held["conv_id"] = min(held["conv_id"], row["conv_id"])
                for name in SUMS:
                    held[name] += row[name]
            else:
                if held is not None:
                    rows.append(held | {"ends": digest.hexdigest()})
                held, digest, any_ends = row, hashlib.sha256(), False
            if row["ends"]:
                digest.update((b"," if any_ends else b"") + row["ends"].encode())
                any_ends = True
        if rows:
            yield pd.DataFrame(rows)
            rows = []
    if held is not None:
        yield pd.DataFrame([held | {"ends": digest.hexdigest()}])


def conversation_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """Return one row per distinct sequence of first turns, from the textless root down.

    ``conversations`` has a row per conversation: a whole-number id and ``turns``,
    an array of (role, text) in order.  Null roles and texts count as empty, a
    null or empty array as a conversation without turns, which is a member of
    the root alone.  Rows with equal ids are separate members.  Rows without an
    id are left out, because no node could name them.  An empty table has no nodes.

    ``conv_id`` is the node's smallest member and, with ``depth``, identifies it;
    ``parent_conv_id`` is that of the node one turn up.  ``n_convs``,
    ``n_children`` and ``n_leaves`` count members, children and childless nodes
    below.  ``saved_tokens`` is how many words a cache of shared openings saves
    in the subtree: each node's last text, once for every member but the first.
    ``ends_sha256`` digests the ids of the members that end here, in order.

    A partition's digests (20 bytes a turn) are held in memory; their number
    grows with the table.  The ids of one node that spans partitions pass
    through one task as text, never all held at once.
    """
    keys = freeze(_keys(conversations, id_col, turns_col))
    turns = keys.agg(F.sum(F.octet_length("key") / TURN_BYTES + 1)).first()[0] or 0
    ranges = keys.repartitionByRange(1 + int(turns) // TURNS_PER_FOREST, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    ordered = freeze(ranges).withColumn("part", F.spark_partition_id())
    edge_keys = ordered.mapInPandas(_edge_keys, "part int, first binary, last binary")
    # One row per partition goes through one task, and three small numbers of it through the driver.
    in_order = edge_keys.repartition(1).sortWithinPartitions("part")
    bounds = in_order.mapInPandas(_boundaries, "part int, shared long, through long").toPandas().to_numpy(np.int64).T.copy()

    def forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch for batch in batches if len(batch)]
        if held:
            rows = pd.concat(held, ignore_index=True)
            yield _forest(rows, int(np.searchsorted(bounds[0], rows["part"].iloc[0])), bounds)

    path = scratch_path(keys.sparkSession, "trie")
    ordered.mapInPandas(forest, NODES).write.parquet(path)
    nodes = keys.sparkSession.read.schema(NODES).parquet(path)
    crossing = nodes.where("top IS NOT NULL")
    merged = freeze(crossing.repartition("top", "depth").sortWithinPartitions("top", "depth", "part").mapInPandas(_merged, NODES))
    # Every partition gets its own copy of the names it needs, so that no name is a hot key.
    names = crossing.select("part", "top", "depth").join(merged.select("top", "depth", F.col("conv_id").alias("name")), ["top", "depth"])
    names = names.select("part", F.col("top").alias("parent_top"), (F.col("depth") + 1).alias("depth"), "name")
    done = nodes.where("top IS NULL").unionByName(merged)
    named = done.where("parent_top IS NOT NULL").join(names, ["part", "parent_top", "depth"])
    whole = done.where("parent_top IS NULL").unionByName(named.withColumn("parent_conv_id", F.col("name")).drop("name"))
    return whole.select("conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends", F.lit(NO_MEMBERS)).alias("ends_sha256"))
