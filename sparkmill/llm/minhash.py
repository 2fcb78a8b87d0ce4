"""Near-duplicate classes by MinHash signatures.

Every set of word shingles is described by its minima under many universal
hash functions; two sets agree in a minimum with the probability of their
Jaccard similarity.  Bands of minima serve as keys that bring similar sets
together, whole signatures sort out chance meetings, and the sets themselves
confirm every link.  Links are joined into classes by alternating large-star
and small-star steps.

Large groups of copies are connected by few comparisons.  First each set is
compared with the least and the greatest set of its bands.  Then sets look for
the closest one of another class in their bands, as long as that links many.
At last all sets that share a band but no class are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.membership import key_filter, may_hold
from sparkmill.llm.store import saved
from sparkmill.llm.words import SPACED, find_words, mix, slices, windows
from sparkmill.operators.graph import connected_components
from sparkmill.operators.skew import join_spread

#: Bands, and minima in each.  Sets that share 80 % of their union miss each other in all bands
#: once in 3.4 million pairs.
BANDS, ROWS = 64, 7

#: Agreement of signatures below which a pair is not compared further: 6.5 standard deviations under the limit.
MARGIN = 6.5

#: Sets look for their closest partners again while at least this share of them finds a link.
AGAIN = 0.02

#: Sets of a band that are compared in one task.
BLOCK = 1024

#: Bytes of text handled at a time.
SLICE = 1 << 20

#: Odd factors: multiplication modulo 2**32 is a universal family on hashed shingles.
_FACTORS = np.random.default_rng(12).integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """Least value of a set's hashes under every function."""
    own = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(own), 2048):
        np.minimum(least, (own[at:at + 2048] * _FACTORS[:, None]).min(1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of minima."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mix((keys << np.uint64(1)) ^ mix(column + np.uint64(1)))
    return keys.view(np.int64)


def _signature(least: np.ndarray) -> bytes:
    """One byte for each minimum."""
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def _parities(shingles: np.ndarray) -> bytes:
    """Whether an odd number of elements falls into each of about four parts per element.

    Sets differ in at least as many elements as these bits.
    """
    parts = 1 << max(3, (4 * len(shingles) - 1).bit_length())
    count = np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts)
    return np.packbits((count & 1).astype(np.uint8), bitorder="little").tobytes()


def _differing(x: bytes, y: bytes) -> int:
    """Elements in which two sets differ at least, by their parities."""
    size, a, b = 8 * max(len(x), len(y)), int.from_bytes(x, "little"), int.from_bytes(y, "little")
    if len(x) < len(y):
        a, b = b, a
    while size > 8 * min(len(x), len(y)):
        size //= 2
        a = (a >> size) ^ (a & ((1 << size) - 1))
    return (a ^ b).bit_count()


def _wanted(percent: int) -> float:
    """Share of equal signature bytes that pairs of ``percent`` similarity practically always reach."""
    s = percent / 100
    return s - MARGIN * np.sqrt(s * (1 - s) / len(_FACTORS))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``words`` words, or of its whole sequence if that is shorter."""
    found = find_words(texts, SPACED, lower=True)
    start, key = windows(found, words)
    at = np.searchsorted(start, found.first)
    for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        if a < b:
            yield np.unique(key[a:b])
        else:
            own = found.hashes[found.first[i]:found.first[i + 1]]
            for j in range(1, len(own)):
                own[0:1] = mix(own[0:1] * np.uint64(3) + own[j:j + 1])
            yield mix(own[:1] + np.uint64(len(own))) if len(own) else own


def _name(shingles: np.ndarray) -> int:
    """Hash that names a set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _described(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, node, n, keys, signature, parities`` of every document.

    Texts without words have no node.  Only the first of equal sets in a slice of documents carries the last three.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            rows, seen = [], set()
            for own in shingle_sets(batch.column("text"), words):
                node = _name(own) if len(own) else None
                if node is None or node in seen:
                    rows.append((node, len(own), None, None, None))
                    continue
                seen.add(node)
                least = minima(own)
                rows.append((node, len(own), band_keys(least), _signature(least), _parities(own)))
            kinds = pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                             ["doc_id", "node", "n", "keys", "signature", "parities"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, node long, n long, keys array<long>, signature binary, parities binary")


def _sets_of(documents: DataFrame, words: int, nodes: DataFrame) -> DataFrame:
    """``node, shingles`` of the sets in ``nodes``.

    A filter of bounded size keeps most other sets from being moved.
    """
    bits = documents.sparkSession.sparkContext.broadcast(key_filter(nodes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            own = {_name(s): s for s in shingle_sets(batch.column("text"), words) if len(s)}
            names = np.array(list(own), np.int64)
            names = names[may_hold(bits.value, names.view(np.uint64))]
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([own[i].tobytes() for i in names.tolist()], pa.binary())],
                                             ["node", "shingles"])

    found = documents.select("text").mapInArrow(run, "node long, shingles binary")
    return found.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``a, b, x, y``: pairs of nodes with a column of each."""
    left = table.select(F.col("node").alias("a"), F.col(column).alias("x"))
    return pairs.join(left, "a").join(table.select(F.col("node").alias("b"), F.col(column).alias("y")), "b").select("a", "b", "x", "y")


def _agreeing(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures agree well enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, len(_FACTORS)) for c in "xy")
            yield batch.select(["a", "b"]).filter(pa.array((x == y).mean(1) >= _wanted(percent)))

    return _both(pairs, signatures, "signature").mapInArrow(run, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``src, dst``: the pairs whose sets share at least ``percent`` of their union."""
    def alike(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        common = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * common >= percent * (len(x) + len(y) - common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices([batch], "x", SLICE):
                fit = [alike(x.as_py(), y.as_py()) for x, y in zip(part.column("x"), part.column("y"))]
                yield part.select(["a", "b"]).filter(pa.array(fit, pa.bool_())).rename_columns(["src", "dst"])

    return _both(pairs, sets, "shingles").mapInArrow(run, "src long, dst long")


def _labels(links: DataFrame) -> DataFrame:
    """``node, component`` of linked sets."""
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return saved(connected_components(ends, links).withColumnRenamed("id", "node"), "minhash-classes")


def _across(members: DataFrame, signatures: DataFrame, percent: int, closest: bool) -> DataFrame:
    """``a, b``: sets of different classes that share a band and agree well enough.

    ``members`` has ``key, node, component``; ``signatures`` has ``node, n, signature, parities`` and only goes to bands
    of several classes.  With ``closest``, each set only meets the one that
    agrees best.  A band that many sets share is split into blocks, and pairs of blocks are spread over tasks.
    """
    per_key = members.groupBy("key").agg(F.count("*").alias("size"), F.min("component").alias("p"), F.max("component").alias("q"))
    mixed = members.join(per_key.filter("p <> q").select("key", "size"), "key")
    mixed = saved(mixed.join(signatures, "node"), "mixed-bands")
    buckets = max(1, mixed.count() // BLOCK)
    own, last = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK)), F.ceil(F.col("size") / BLOCK) - 1
    meeting = F.transform(F.sequence(F.lit(0).cast("long"), last),
                          lambda x: F.struct(F.least(x, own).alias("low"), F.greatest(x, own).alias("high")))
    placed = mixed.select("key", "node", "n", "component", "signature", "parities", own.alias("own"), F.inline(meeting)).withColumn(
        "bucket", F.pmod(F.xxhash64("key", "low", "high"), F.lit(buckets)))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("key", "low", "high")])
        key, low, high, own, node, n, component = (
            rows.column(c).to_numpy() for c in ("key", "low", "high", "own", "node", "n", "component"))
        signature = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(-1, len(_FACTORS))
        parities = rows.column("parities").to_pylist()
        new = np.append(True, (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
        begin, end = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(key))
        group, found = np.cumsum(new) - 1, {}
        for i in range(len(key)):
            first = begin[group[i]] if closest else i + 1
            rest = slice(first, end[group[i]])
            # Pairs within a block are compared where the block meets itself.
            other = np.flatnonzero((component[rest] != component[i]) & ((own[rest] != own[i]) | (low[i] == high[i]))) + first
            if not len(other):
                continue
            same = (signature[other] == signature[i]).mean(1)
            if closest:
                best = int(same.argmax())
                if same[best] >= _wanted(percent):
                    found[node[i]] = max(found.get(node[i], (0, 0)), (same[best], node[other[best]]))
                continue
            for j in other[same >= _wanted(percent)].tolist():
                if (100 + percent) * _differing(parities[i], parities[j]) <= (100 - percent) * (n[i] + n[j]):
                    found[min(node[i], node[j]), max(node[i], node[j])] = 1.0, 0
        pairs = [(a, b, s) for a, (s, b) in found.items()] if closest else [(*pair, 1.0) for pair in found]
        return pa.table({c: pa.array(v, k) for c, v, k in zip(
            ("a", "b", "same"), zip(*pairs) if pairs else [[]] * 3, (pa.int64(), pa.int64(), pa.float64()))})

    found = placed.groupBy("bucket").applyInArrow(compare, "a long, b long, same double")
    if closest:
        found = found.groupBy("a").agg(F.max_by("b", "same").alias("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return found.select("a", "b").distinct()


def near_duplicate_classes(documents: DataFrame, words: int = 2, percent: int = 80) -> DataFrame:
    """Class of near-duplicates of every document: ``doc_id, n_shingles, component_id, kept``.

    A document's set holds its distinct runs of ``words`` words (A-Z in lower case, separated by ASCII white
    space), or the whole sequence if it is shorter.  Documents whose sets share at least ``percent`` of their union
    are linked, and ``component_id`` is the least ``doc_id`` that links lead to.  ``kept`` marks the document
    with that id.

    Null texts and texts without words are linked with nothing, and are kept.  Repeated rows are linked with
    each other, and all of them are kept if one is.  A null ``doc_id`` is the least only among nulls.
    An empty table gives an empty result.
    """
    described = saved(_described(documents, words), "minhash-signatures")
    keyed = described.filter("keys is not null")
    banded = keyed.select("node", F.explode("keys").alias("key"))
    ends = banded.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("greatest")).filter("least <> greatest")
    shared = saved(banded.join(ends, "key").distinct(), "shared-bands")
    signatures = saved(keyed.join(shared.select("node").distinct(), "node", "left_semi")
                       .select("node", "n", "signature", "parities").dropDuplicates(["node"]), "shared-signatures")
    sets = saved(_sets_of(documents, words, signatures.select("node")), "shared-sets")
    pairs = (shared.select(F.col("node").alias("a"), F.explode(F.array("least", "greatest")).alias("b")).filter("a <> b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    tested = saved(_agreeing(pairs, signatures, percent), "agreeing-pairs")
    links = saved(_linked(tested, sets, percent), "minhash-links")
    labels, closest, enough = _labels(links), True, AGAIN * signatures.count()
    while True:
        members = (shared.select("key", "node").join(labels, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")))
        across = _across(members, signatures, percent, closest)
        pairs = saved(across.join(tested, ["a", "b"], "left_anti"), "agreeing-pairs")
        more = saved(_linked(pairs, sets, percent), "minhash-links")
        found = more.count()
        tested = tested.unionByName(pairs)
        if found:
            links = links.unionByName(more)
            labels = _labels(links)
        if not closest:
            break
        closest = found > enough
    return _with_least_ids(described.select("doc_id", "node", "n"), labels)


def _with_least_ids(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Name every class by its least document id."""
    copies = documents.filter("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("least"))
    classed = saved(copies.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")), "class-sizes")
    least = saved(classed.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("sets")), "class-ids")
    named = saved(join_spread(classed.select("node", "copies", "component"), least, "component", "sets")
                  .select("node", "copies", "component_id"), "named-sets")
    found = join_spread(documents.filter("node is not null"), named, "node", "copies")
    alone = documents.filter("node is null").withColumn("component_id", F.col("doc_id"))
    return found.select(alone.columns).unionByName(alone).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
