"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.components import connected_components
from flightlens.llm.rows import saved

BITS = 64
#: Fingerprints looked at to place the bits and thresholds; the search itself covers all.
PLAN_SAMPLE = 2048


def _fingerprint(text: str | None, width: int) -> int:
    """Bits set in over half of the shingles' XXH64 values (seed 42), as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts.tolist(), ends[width - 1 :].tolist()) if len(words) >= width else [(0, len(line))]
    hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in spans], "<u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text, shingle_words: int = 3):
    """Column expression: the text's 64-bit SimHash over its lower-cased word shingles, repeats included.

    A text of fewer words is one shingle; one without words, or null, has fingerprint 0.
    """

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    return F.arrow_udf(of, "long")(text)


def plan_partitions(sample: np.ndarray, rows: int, parts: int, distance: int) -> list[tuple[int, int]]:
    """Place the 64 bits in ``parts`` partitions, with a threshold each: (bit mask, bits that may differ).

    Bits that often differ together share a partition, which leaves the others more selective. By the generalised
    pigeonhole principle, two fingerprints at most ``distance`` bits apart differ by at most the threshold in some
    partition if the thresholds sum to ``distance - parts + 1`` (-1 skips a partition). Dynamic programming over the
    partitions picks those with the fewest probes and expected candidates for ``rows`` fingerprints, estimated from
    the sample.
    """
    bits = (sample.astype(np.uint64)[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    centred = bits.astype(float) - bits.mean(0) if len(sample) else np.zeros((1, BITS))
    alike = np.abs(centred.T @ centred)
    free, groups = set(range(BITS)), []
    for i in range(parts):
        size = BITS // parts + (i < BITS % parts)
        group = [min(free, key=lambda b: (-alike[b, sorted(free)].sum() + alike[b, b], b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(min(free, key=lambda b: (-alike[b, group].sum(), b)))
            free.remove(group[-1])
        groups.append(group)
    pairs = max(1, len(sample) * (len(sample) - 1))
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        masked = bits[:, group].astype(np.float32)
        ones = masked.sum(1)
        apart = np.rint(ones[:, None] + ones[None] - 2 * masked @ masked.T) if len(sample) else np.zeros((0, 0))
        following: dict[int, tuple[float, list[int]]] = {}
        for (total, (cost, chosen)), limit in product(best.items(), range(-1, distance + 1)):
            near = ((apart <= limit).sum() - len(sample)) / pairs * rows if limit >= 0 else 0
            probes = sum(len(list(combinations(range(len(group)), k))) for k in range(min(limit, 2) + 1)) if limit < 3 else 10.0**6
            option = (cost + max(0.0, near) + probes, [*chosen, limit])
            if total + limit not in following or option < following[total + limit]:
                following[total + limit] = option
        best = following
    return [(sum(1 << b for b in g), limit) for g, limit in zip(groups, best[distance - parts + 1][1])]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def near_links(prints: DataFrame, column: str, distance: int = 3, parts: int = 2) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct fingerprints at most ``distance`` bits apart, found by ``plan_partitions``.

    One side is indexed by its bits in each partition; the other looks these up with up to the threshold flipped.
    """
    sample = prints.select(column).orderBy(F.xxhash64(column), column).limit(PLAN_SAMPLE).collect()
    plan = plan_partitions(np.array([r[0] for r in sample], np.int64), prints.count(), parts, distance)
    probes, index = [], []
    for part, (mask, limit) in enumerate(plan):
        places = [b for b in range(BITS) if mask >> b & 1]
        flips = [sum(1 << b for b in c) for k in range(limit + 1) for c in combinations(places, k)]
        probes += [(part, _signed(mask), _signed(f)) for f in flips]
        index += [(part, _signed(mask))] if limit >= 0 else []

    def listed(rows: list[tuple], names: str):
        text = ",".join(f"named_struct({','.join(f"'{n}',{v}L" for n, v in zip(names.split(), r))})" for r in rows)
        return F.expr(f"explode(array({text}))".replace("-9223372036854775808L", "(-9223372036854775807L - 1L)"))

    known = prints.select(F.col(column).alias("a"), listed(index, "part mask").alias("p")).select("a", "p.part", F.expr("a & p.mask").alias("bits"))
    asked = prints.select(F.col(column).alias("b"), listed(probes, "part mask flip").alias("p")).select("b", "p.part", F.expr("(b ^ p.flip) & p.mask").alias("bits"))
    return known.join(asked, ["part", "bits"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.expr("a ^ b")) <= distance)).select("a", "b")


def _grouped(docs: DataFrame, id_column: str, text: Column, shingle_words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Each document's id and fingerprint; each fingerprint's group (its least fingerprint) and the group's least id."""
    prints = saved(docs.select(F.col(id_column).alias("doc_id"), simhash(text, shingle_words).alias("fingerprint")))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    groups = connected_components(near_links(distinct, "fingerprint", distance)).select(F.col("node").alias("fingerprint"), "component")
    groups = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = groups.groupBy(F.struct("component").alias("k")).agg(F.min("least_id").alias("component_id"))
    least = least.select(F.col("k.component").alias("component"), "component_id")
    return prints, saved(groups.join(least, "component").select("fingerprint", "component", "component_id"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``, the least id of its group.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; a group is all that links reach.
    Texts without words share fingerprint 0 and are linked like any others. ``component_id`` is null only if no
    document of the group has an id; repeated rows give repeated results. An empty table gives no rows.
    """
    prints, groups = _grouped(docs, id_column, F.col(text_column), shingle_words, distance)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns: that with the least id.

    Of several rows with that id, or if no document of the group has an id, the least text stays.
    """
    prints, groups = _grouped(docs, "doc_id", F.col("text"), shingle_words, distance)
    named = groups.where("component_id is not null").select(F.col("component_id").alias("doc_id")).distinct()
    row, text = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce("text", F.lit(""))
    kept = docs.join(named, "doc_id", "left_semi").select(F.struct("doc_id").alias("k"), row, text.alias("t"))
    nameless = groups.where("component_id is null").select(F.col("fingerprint").alias("print"), "component")
    rest = docs.where("doc_id is null").select(simhash(F.col("text"), shingle_words).alias("print"), row, text.alias("t")).join(nameless, "print")
    kept = kept.groupBy("k").agg(F.min_by("row", "t").alias("row")).select("row.*")
    return kept.union(rest.groupBy("component").agg(F.min_by("row", "t").alias("row")).select("row.*"))
