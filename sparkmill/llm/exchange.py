"""Regrouping of very many 64-bit keys in packed form.

A slice of documents sends its keys to buckets as one row per bucket, so Spark
moves a few large binaries instead of a row per key.  A bucket is a range of
the hash space with a bounded share of the keys; a slice sends each distinct
key once, so that a key held by a third of all documents adds no more than an
entry per slice.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose keys share a bucket.
BUCKET_BYTES = 24 << 20

#: Parts in which the keys of a bucket are compared.
_PARTS = 8

SCHEMA = "bucket long, keys binary, places binary, owners binary, first binary"


def bucket_count(documents: DataFrame) -> int:
    """Number of buckets for the keys of these documents' texts."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-size // BUCKET_BYTES))


def _pack(values: np.ndarray) -> bytes:
    """Ascending integers as steps, by byte planes, which block compression shrinks well."""
    steps = np.diff(values, prepend=0).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.int64)


class Entries(NamedTuple):
    """Keys with their places in a slice; places ``first[i]:first[i + 1]`` belong to ``owners[i]``.

    An owner is one 64-bit integer or a row of several.
    """

    keys: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    first: np.ndarray

    def rows(self, buckets: int) -> pa.RecordBatch:
        """One packed row for each bucket that has entries."""
        bucket = ((self.keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        order = np.argsort(bucket.astype(np.uint16 if buckets < 1 << 16 else np.uint64), kind="stable")
        ids, begin = np.unique(bucket[order], return_index=True)
        out = []
        for i, a, b in zip(ids.tolist(), begin.tolist(), [*begin[1:].tolist(), len(order)]):
            own = order[a:b]
            places = self.places[own]
            at = np.searchsorted(self.first, places, "right") - 1
            used = np.unique(at)
            out.append((i, self.keys[own].tobytes(), _pack(places), self.owners[used].tobytes(),
                        _pack(self.first[used])))
        columns = zip(*out) if out else [[]] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.binary()] * 4])],
            ["bucket", "keys", "places", "owners", "first"])


def owned_entries(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a bucket, the number of each one's owner, their places counted from the owner's first, and the owners.

    Owners stand once for each slice, not once for each key, so wide ones take little memory.
    """
    keys, which, places, owners, known = [], [], [], [], 0
    for k, p, o, f in zip(*(bucket.column(c).to_pylist() for c in ("keys", "places", "owners", "first"))):
        own, first = _unpack(p), _unpack(f)
        at = np.searchsorted(first, own, "right") - 1
        owner = np.frombuffer(o, np.int64)
        keys.append(np.frombuffer(k, np.uint64))
        which.append(at + known)
        places.append(own - first[at])
        owners.append(owner if len(owner) == len(first) else owner.reshape(len(first), -1))
        known += len(first)
    return np.concatenate(keys), np.concatenate(which), np.concatenate(places), np.concatenate(owners)


def shared_keys(bucket: pa.Table) -> np.ndarray:
    """Tell for each entry of a bucket whether another one has the same key."""
    keys = np.concatenate([np.frombuffer(k.as_buffer(), np.uint64) for k in bucket.column("keys")])
    shared, last = np.zeros(len(keys), bool), (keys & np.uint64(_PARTS - 1)).astype(np.uint8)
    for part in range(_PARTS):
        own = np.flatnonzero(last == part)
        own = own[np.argsort(keys[own])]
        same = keys[own[1:]] == keys[own[:-1]]
        shared[own[1:][same]] = shared[own[:-1][same]] = True
    return shared


def places_of(bucket: pa.Table, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Owners of the wanted entries (all, if None), and their places (32-bit) counted from the owner's first.

    One slice is unpacked at a time, so the others' entries take no memory.
    """
    owners, places, done = [np.zeros(0, np.int64)], [np.zeros(0, "<i4")], 0
    for p, o, f in zip(*(bucket.column(c) for c in ("places", "owners", "first"))):
        place, first = _unpack(p.as_buffer()), _unpack(f.as_buffer())
        if wanted is not None:
            done, place = done + len(place), place[wanted[done:done + len(place)]]
        at = np.searchsorted(first, place, "right") - 1
        owners.append(np.frombuffer(o.as_buffer(), np.int64)[at])
        places.append((place - first[at]).astype("<i4"))
    return np.concatenate(owners), np.concatenate(places)


def entries(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a bucket, their owners, and their places counted from the owner's first."""
    keys, which, places, owners = owned_entries(bucket)
    return keys, owners[which], places
