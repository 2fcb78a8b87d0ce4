"""Packing of tokenised documents into sequences of fixed capacity.

Only lengths matter to a packing, and there are at most as many lengths as
the capacity.  So Spark counts the pieces of each length, the small table of
counts is packed as a whole, and Spark deals the pieces out to the planned
places.  The plan's size depends on the capacity, not on the corpus.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.store import saved
from sparkmill.llm.vocabulary import lower_letters, vocabulary
from sparkmill.llm.words import slices
from sparkmill.operators.positions import running_before

#: Steps that the search for one sequence's fillings may take, and fillings without waste that end it.
SEARCH_STEPS, ENOUGH = 3000, 8

#: Sequences that the search may fill, tried ones included, beyond one for each length.
TRIES = 2000

#: Blocks that pieces of one length are numbered in, so that no task holds them all.
BLOCKS = 1024

#: A filling: how many pieces of each length, and how many sequences are filled so.
Plan = list[tuple[dict[int, int], int]]


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing over counts of lengths: each piece goes to the fullest sequence that has room."""
    rooms: list[int] = []
    groups: dict[int, list[tuple[dict[int, int], int]]] = {}

    def put(filling: dict[int, int], times: int) -> None:
        room = capacity - sum(k * n for k, n in filling.items())
        if room not in groups:
            insort(rooms, room)
        groups.setdefault(room, []).append((filling, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and (i := bisect_left(rooms, length)) < len(rooms):
            room = rooms[i]
            filling, times = groups[room].pop()
            if not groups[room]:
                del groups[room], rooms[i]
            each = min(room // length, left)
            used = min(times, left // each)
            put(filling | {length: filling.get(length, 0) + each}, used)
            if used < times:
                put(filling, times - used)
            left -= each * used
        each = capacity // length
        if left >= each:
            put({length: each}, left // each)
        if left % each:
            put({length: left % each}, 1)
    return [x for group in groups.values() for x in group]


def _fillings(room: int, lengths: list[int], left: Counter, spare: int) -> list[tuple[int, ...]]:
    """Undominated fillings of ``room`` that waste at most ``spare``, least waste first.

    A filling is dominated if a free piece fits in its waste, or in place of a
    smaller piece: swapping the two never costs a sequence.  Depth-first
    search from the largest fitting length meets good fillings first.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    chosen: list[int] = []
    rooms, at, exact = [room], [len(lengths)], 0

    def dominated(waste: int) -> bool:
        return any(left[k] > chosen.count(k) for x in {0, *chosen}
                   for k in lengths[bisect_right(lengths, x):bisect_right(lengths, x + waste)])

    for step in range(SEARCH_STEPS):
        if at[-1] == len(lengths):  # reached for the first time
            if rooms[-1] <= spare and not dominated(rooms[-1]):
                found.append((rooms[-1], tuple(chosen)))
                exact += not rooms[-1]
            top = bisect_right(lengths, chosen[-1]) if chosen else len(lengths)
            at[-1] = min(top, bisect_right(lengths, rooms[-1]))
        at[-1] -= 1
        if at[-1] < 0:
            at.pop(), rooms.pop()
            if not at or exact >= ENOUGH:
                break
            chosen.pop()
        elif left[length := lengths[at[-1]]] > chosen.count(length):
            chosen.append(length)
            rooms.append(rooms[-1] - length)
            at.append(len(lengths))
    return [filling for _, filling in sorted(found, key=lambda x: x[0])]


def _repacked(counts: dict[int, int], capacity: int, spare: int) -> Plan | None:
    """A packing that wastes at most ``spare``, by bin completion, or None if none was found.

    Sequences are built around the largest piece left.  Each filling is repeated
    as often as the counts allow, or else used once; where the waste rules out
    a saving, the last choice is taken back and the next one tried.
    """
    left, lengths, plan = Counter(counts), sorted(counts), []

    def choices() -> Iterator[tuple[Counter, int, int]]:
        largest = lengths[-1]
        left[largest] -= 1
        found = [Counter((largest, *f)) for f in _fillings(capacity - largest, lengths, left, spare)]
        left[largest] += 1
        most = [min(left[k] // c for k, c in f.items()) for f in found]
        waste = [capacity - sum(k * c for k, c in f.items()) for f in found]
        return iter([(f, times, times * w) for f, m, w in zip(found, most, waste)
                     for times in sorted({m, 1}, reverse=True) if times * w <= spare])

    def take(filling: Counter, times: int) -> None:
        for k, c in filling.items():
            before, left[k] = left[k], left[k] - c * times
            if not left[k]:
                del lengths[bisect_left(lengths, k)]
            elif not before:
                insort(lengths, k)

    open_choices = [choices()]
    for _ in range(TRIES + len(counts)):
        while (choice := next(open_choices[-1], None)) is None:
            open_choices.pop()
            if not open_choices:
                return None
            filling, times, waste = plan.pop()
            take(filling, -times)
            spare += waste
        plan.append(choice)
        take(*choice[:2])
        spare -= choice[2]
        if not lengths:
            return [(dict(filling), times) for filling, times, _ in plan]
        open_choices.append(choices())
    return None


def fill_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Pack ``counts`` (length to number of pieces) into few sequences.

    The best-fit packing is the first incumbent.  Until it meets the lower
    bound, a search tries to save a sequence, within a bounded number of tries.
    """
    incumbent, total = best_fit(counts, capacity), sum(k * c for k, c in counts.items())
    while (spare := (sum(times for _, times in incumbent) - 1) * capacity - total) >= 0:
        better = _repacked(counts, capacity, spare)
        if not better:
            break
        incumbent = better
    return incumbent


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: whole texts as token ids, cut at the capacity only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokenizer, lower_letters)
        for batch in slices(batches):
            rows, first = known.encode(batch.column("text"))
            size = known.length[rows]
            ends = np.concatenate([[0], np.cumsum(size)])
            ids = known.ids[np.repeat(known.begin[rows] - ends[:-1], size) + np.arange(ends[-1])].astype("<u4")
            out: list[tuple[int, ...]] = []
            for i, (a, b) in enumerate(zip(ends[first[:-1]].tolist(), ends[first[1:]].tolist())):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                out += [(i, k // capacity, k, len(cut := own[k:k + capacity]), zlib.crc32(cut.tobytes()))
                        for k in range(0, len(own), capacity)]
            row, *rest = (pa.array(x, pa.int64()) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), rest[0].cast(pa.int32()), *rest[1:]],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity``, as few as found.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``,
    one row per piece.  ``end_id`` ends each document, so null and empty texts
    take one token.  Only documents above the capacity are cut.  Repeated rows
    are packed each; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    pieces = saved(token_pieces(documents, tokenizer, end_id, capacity), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    slots, sequence = [], 0
    placed: Counter = Counter()
    for filling, times in fill_sequences(counts, capacity):
        offset = 0
        for length, each in filling.items():
            slots.append((length, placed[length], each, sequence, offset))
            placed[length] += each * times
            offset += each * length
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    plan = spark.sparkContext.broadcast(table)  # bounded by the number of lengths

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, begin, each, first, offset = plan.value.T
        keys = (length << 44) + begin
        for batch in batches:
            own, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (own << 44) + rank, "right") - 1
            nth = rank - begin[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(first[at] + nth // each[at]), pa.array(offset[at] + nth % each[at] * own)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BLOCKS))
    ranked = running_before(pieces, ["length"], block, ["doc_id", "piece", "ids_crc32"], F.lit(1), "rank")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
