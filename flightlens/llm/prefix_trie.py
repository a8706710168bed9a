"""The tree of turns that conversations begin with: what a cache of shared beginnings would hold, and what it would save.

Conversations with equal turns are first counted as one sequence. The distinct sequences are dealt to tasks by ranges
of their sorted order, so each task has a part of the tree whose size doesn't depend on how common a beginning is. A
task packs its part into a double array: a turn with the number ``t`` leads from node ``n`` to ``BASE[n] + t``, if
``CHECK`` of that place is ``n``. All sequences are then led through it together, and the nodes' figures summed up.

Neighbouring tasks share the nodes along their common border, such as the root. Each task reports the nodes on its first
and last path apart, and these are merged for all tasks. Figures of a shared node add up; what several tasks counted
once each (the node's own text, a leaf that has children elsewhere) is put right in all nodes above it.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.rows import saved

#: Turns of distinct conversations that one task packs; a longer conversation stands alone.
TURNS_A_TASK = 500_000
#: Conversation ids are joined into texts by ranges of so many before they are hashed in order.
_IDS_A_BLOCK = 4096
_NO_IDS = hashlib.sha256().hexdigest()
_ROWS = 50_000

_FIGURES = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_BORDER = f"array<struct<{_FIGURES.replace(' ', ': ').replace(',: ', ', ')}, key: binary, bytes: long>>"
_NODES = f"{_FIGURES}, parent_conv_id long, parent_key binary, path array<binary>, border {_BORDER}"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _sequences(turns: DataFrame, every: DataFrame | None) -> DataFrame:
    """``conv_id`` and ``turns`` (two hashes and the text's bytes of each, in order) of every conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").cast("long"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("bytes")
    )
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if every is not None:
        rows = rows.unionByName(every.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: t.dropFields("turn")).alias("turns"))


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Least id, number and SHA-256 of the ids of each sequence, whose blocks of ids follow each other in order."""
    current, least, count, digest = None, None, 0, None
    for batch in batches:
        done = []
        for a, b, _, ids, first, size in zip(*[c.to_pylist() for c in batch.columns]):
            if (a, b) != current:
                if current is not None:
                    done.append((least, count, digest.hexdigest()))
                current, least, count, digest = (a, b), first, 0, hashlib.sha256()
            digest.update((("," if count else "") + ids).encode())
            count += size
        yield _table(done, "conv_id n_convs ends_sha256")
    if current is not None:
        yield _table([(least, count, digest.hexdigest())], "conv_id n_convs ends_sha256")


def _table(rows: list[tuple], names: str) -> pa.RecordBatch:
    names = names.split()
    kinds = [pa.string() if n.endswith("sha256") else pa.int64() for n in names]
    return pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)


def pack(turns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BASE and CHECK of sorted distinct sequences, and each turn's dense number from 1 on. The root is place 0.

    ``turns`` holds the sequences' turns one after another, as any numbers below their count. Numbers are given as the
    tree is built from the root down, so siblings mostly have neighbouring ones and fit together into the array.
    """
    starts, numbers, given = np.cumsum(lengths) - lengths, np.zeros(len(turns) + 1, np.int64), 0
    base, check, used, narrow, wide = [0], [-1], bytearray(b"\1"), 1, 1
    waiting = deque([(0, 0, len(lengths), 0)])
    while waiting:
        node, low, high, depth = waiting.popleft()
        if low < high and lengths[low] == depth:
            low += 1  # this sequence ends here
        if low == high:
            continue
        if high - low == 1:
            children, cuts = [int(turns[starts[low] + depth])], [low, high]
        else:
            here = turns[starts[low:high] + depth]
            first = np.flatnonzero(np.diff(here, prepend=-1))
            children, cuts = here[first].tolist(), [*(first + low).tolist(), high]
        for child in children:
            if not numbers[child]:
                given += 1
                numbers[child] = given
        ids = [int(numbers[c]) for c in children]
        least, span = min(ids), max(ids) - min(ids)
        place = narrow if len(ids) == 1 else wide
        while True:
            if place + span >= len(used):
                used.extend(bytes(place + span + 1))
            free = used.find(0, place)
            place = free if free >= 0 else len(used)
            if place + span < len(used):
                if all(not used[place - least + i] for i in ids):
                    break
                place += 1
        if len(ids) == 1:
            narrow = place + 1
        else:
            wide = place + 1
        if len(check) < len(used):
            base.extend([0] * (len(used) - len(base)))
            check.extend([-1] * (len(used) - len(check)))
        base[node] = place - least
        for i, begin, end in zip(ids, cuts, cuts[1:]):
            used[base[node] + i], check[base[node] + i] = 1, node
            waiting.append((base[node] + i, begin, end, depth + 1))
    return np.array(base), np.array(check), numbers[turns] if len(turns) else turns


def _key(path: np.ndarray) -> list[bytes]:
    """A name for the root and each node of a path, from the hashes of its turns."""
    digest, names = hashlib.blake2b(digest_size=16), []
    for turn in [b"", *[row.tobytes() for row in path]]:
        digest.update(turn)
        names.append(digest.digest())
    return names


def _tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack one range of sequences, and list its nodes and the two paths along its borders."""
    table = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.record_batch({})])
    if not table.num_rows:
        return
    lists = table.column("turns").combine_chunks()
    lengths, flat = np.diff(lists.offsets.to_numpy()), lists.flatten()
    hashes = np.stack([flat.field(c).to_numpy() for c in ("a", "b")], 1)
    bytes_ = flat.field("bytes").to_numpy()
    weights, names = table.column("n_convs").to_numpy(), table.column("conv_id").to_numpy()
    starts = np.cumsum(lengths) - lengths
    distinct = np.unique(hashes, axis=0, return_inverse=True)[1].ravel() if len(hashes) else np.zeros(0, np.int64)
    base, check, numbers = pack(distinct, lengths)

    # Lead all sequences through the array together, one turn at a time.
    size = len(base)
    convs, depths, texts = np.zeros(size, np.int64), np.full(size, -1), np.zeros(size, np.int64)
    least = np.full(size, np.iinfo(np.int64).max)
    convs[0], depths[0], least[0] = weights.sum(), 0, names.min()
    state, alive, places = np.zeros(len(lengths), np.int64), np.arange(len(lengths)), np.zeros(len(distinct), np.int64)
    levels = []
    while len(alive := alive[lengths[alive] > len(levels)]):
        turn = starts[alive] + len(levels)
        node = base[state[alive]] + numbers[turn]
        state[alive] = places[turn] = node
        texts[node], depths[node] = bytes_[turn], len(levels) + 1
        np.add.at(convs, node, weights[alive])
        np.minimum.at(least, node, names[alive])
        levels.append(np.unique(node))
    ends = np.full(size, _NO_IDS, object)
    ends[state] = table.column("ends_sha256").to_pylist()

    # Sum up from the leaves to the root.
    children = np.bincount(check[check >= 0], minlength=size)
    leaves, savings = (children == 0).astype(np.int64), (convs - 1) * texts
    for level in reversed(levels):
        np.add.at(leaves, check[level], leaves[level])
        np.add.at(savings, check[level], savings[level])

    keys: dict[int, bytes] = {}
    figures = [least, depths, convs, children, leaves, savings, ends]
    for i in dict.fromkeys((0, len(lengths) - 1)):
        turns = slice(starts[i], starts[i] + lengths[i])
        path, names_ = [0, *places[turns].tolist()], _key(hashes[turns])
        new = [(n, k) for n, k in zip(path, names_) if n not in keys]
        keys.update(new)
        border = [dict(zip(_FIELDS, [f[n] for f in figures])) | {"key": k, "bytes": texts[n]} for n, k in new]
        yield pa.RecordBatch.from_pylist([{"path": names_, "border": border}], schema=_schema())
    inner = np.flatnonzero(depths > 0)
    inner = inner[~np.isin(inner, list(keys))]
    for i in range(0, len(inner), _ROWS):
        nodes = inner[i : i + _ROWS]
        above = [keys.get(n) for n in check[nodes].tolist()]
        columns = [pa.array(f[nodes]) for f in figures]
        columns += [pa.array(least[check[nodes]], mask=np.array([k is not None for k in above])), pa.array(above, pa.binary())]
        columns += [pa.nulls(len(nodes), _schema().field(c).type) for c in ("path", "border")]
        yield pa.record_batch(columns, schema=_schema())


_FIELDS = [f.split()[0] for f in _FIGURES.split(", ")]


def _schema() -> pa.Schema:
    figures = [(n, pa.string() if n == "ends_sha256" else pa.int64()) for n in _FIELDS]
    border = pa.list_(pa.struct([*figures, ("key", pa.binary()), ("bytes", pa.int64())]))
    return pa.schema([*figures, ("parent_conv_id", pa.int64()), ("parent_key", pa.binary()), ("path", pa.list_(pa.binary())), ("border", border)])


def _merged_borders(paths: DataFrame) -> DataFrame:
    """The nodes on the tasks' borders, each once, with the figures of the whole tree."""
    nodes = paths.select("path", F.element_at("path", -1).alias("path_end"), F.inline("border"))
    nodes = nodes.withColumn("parent_key", F.get("path", F.col("depth").cast("int") - 1))
    merged = nodes.groupBy("key").agg(
        *[F.min(c).alias(c) for c in ("conv_id", "depth", "parent_key", "path_end", "bytes")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_IDS, F.col("ends_sha256"))), F.lit(_NO_IDS)).alias("ends_sha256"),
        (F.count("*") - 1).alias("again"),
        F.count_if(F.col("n_children") == 0).alias("childless"),
    )
    ways = paths.select(F.element_at("path", -1).alias("path_end"), "path")
    above = merged.where("again > 0").join(ways, "path_end").select(
        "depth", "again", "bytes", "childless", F.posexplode(F.slice("path", F.lit(1), F.col("depth").cast("int") + 1)).alias("at", "key")
    )
    change = above.groupBy("key").agg(
        F.sum(F.when(F.expr("at = depth - 1"), F.col("again")).otherwise(0)).alias("children_again"),
        F.sum("childless").alias("leaves_again"),
        F.sum(F.col("again") * F.col("bytes")).alias("bytes_again"),
    )
    right = {"n_children": -F.col("children_again"), "n_leaves": -F.col("leaves_again"), "saved_tokens": F.col("bytes_again")}
    return merged.join(change, "key", "left").withColumns({c: F.col(c) + F.coalesce(by, F.lit(0)) for c, by in right.items()})


def prefix_nodes(turns: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one (the root) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A conversation's turns follow
    by ``turn`` (null first), those with equal numbers in a fixed order. A null role or text counts as empty; turns
    without a conversation id are left out. ``every`` may list conversations (``conv_id``) that have no turns: they
    belong to the root. Without any conversation there are no nodes.

    ``conv_id`` is the least conversation that begins so, ``depth`` the number of turns, ``parent_conv_id`` that of the
    node with one turn less; ``n_convs`` counts the conversations, ``n_children`` the nodes one turn longer and
    ``n_leaves`` the nodes below (or this one) that no conversation continues. ``saved_tokens`` sums, over this node and
    all below, the bytes of the last text times the conversations beyond the first. ``ends_sha256`` is the hash of the
    ids, ascending and joined by commas, of the conversations that end here.
    """
    sequences = saved(_sequences(turns, every))
    same = [F.xxhash64("turns").alias("one"), F.xxhash64(F.lit(1), "turns").alias("two"), F.floor(F.col("conv_id") / _IDS_A_BLOCK).alias("block")]
    blocks = sequences.select("conv_id", *same).groupBy("one", "two", "block").agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
    )
    ordered = blocks.repartition("one", "two").sortWithinPartitions("one", "two", "block")
    distinct = sequences.join(ordered.mapInArrow(_hash_in_order, "conv_id long, n_convs long, ends_sha256 string"), "conv_id")
    total = sequences.agg(F.sum(F.size("turns"))).first()[0] or 0
    tasks = max(turns.sparkSession.sparkContext.defaultParallelism, total // TURNS_A_TASK)
    listed = saved(distinct.repartitionByRange(tasks, "turns").sortWithinPartitions("turns").mapInArrow(_tree, _NODES))

    borders = saved(_merged_borders(listed.where("path is not null")))
    parents = borders.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = listed.where("path is null")
    below = inner.where("parent_key is not null").drop("parent_conv_id").unionByName(borders, allowMissingColumns=True)
    return inner.where("parent_key is null").select(*COLUMNS).unionByName(below.join(parents, "parent_key", "left").select(*COLUMNS))
