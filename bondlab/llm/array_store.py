"""Sorted arrays in shared files, which tasks look up through memory maps.

A table of numeric keys and values is cut into shards by the keys' leading
bits.  Every shard is one file: the sorted keys, then each value column.  The
operating system pages in what a lookup touches and shares it between the
processes of a machine, so a table may be larger than a worker's memory.

Files are written by tasks, each attempt under a name of its own; only those
that a finished task reported are read, so lost or repeated tasks do no harm.
"""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlab.llm.grouped_batches import group_bounds, whole_groups
from bondlab.session import checkpoint_dir, materialize

SHARD_ROWS = 1 << 20


class Shard(NamedTuple):
    path: str
    first: int  # position of its first key among all keys
    rows: int


class SortedArrays(NamedTuple):
    """A stored table: shards by number, and the value columns' types."""

    shards: dict[int, Shard]
    shift: int
    kinds: tuple[str, ...]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Position of every key (-1: absent) and its values (0 if absent)."""
        wanted, back = np.unique(keys, return_inverse=True)
        places = np.full(len(wanted), -1, np.int64)
        values = [np.zeros(len(wanted), kind) for kind in self.kinds]
        numbers = wanted >> np.uint64(self.shift)
        cuts = np.flatnonzero(np.diff(numbers.astype(np.float64), prepend=-1, append=-1))
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            shard = self.shards.get(int(numbers[lo]))
            if shard is None:
                continue
            stored, *columns = _open(shard.path, shard.rows, self.kinds)
            at = np.minimum(np.searchsorted(stored, wanted[lo:hi]), shard.rows - 1)
            here = stored[at] == wanted[lo:hi]
            places[lo:hi][here] = at[here] + shard.first
            for out, column in zip(values, columns):
                out[lo:hi][here] = column[at[here]]
        return places[back], [out[back] for out in values]


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(path)


@functools.lru_cache(maxsize=4096)
def _open(path: str, rows: int, kinds: tuple[str, ...]) -> list[np.ndarray]:
    """Memory maps of a shard's columns.  A file of a remote store is copied
    to a nameless local file first, which vanishes with the process."""
    system, local = _filesystem(path)
    source = local
    if not isinstance(system, fs.LocalFileSystem):
        source = tempfile.TemporaryFile()
        with system.open_input_stream(local) as stream:
            while block := stream.read(1 << 24):
                source.write(block)
        source.flush()
    out, offset = [], 0
    for kind in ("uint64", *kinds):
        out.append(np.memmap(source, kind, "r", offset, (rows,)))
        offset += rows * np.dtype(kind).itemsize
    return out


def store_sorted(table: DataFrame, name: str, rows: int, key_bits: int = 64) -> SortedArrays:
    """Store ``table`` (``key`` and numeric value columns, ``rows`` rows).

    Keys are distinct, below 2**``key_bits`` and spread evenly over that range.
    """
    kinds = {"bigint": "int64", "int": "int32", "float": "float32", "double": "float64"}
    columns = [c for c in table.columns if c != "key"]
    types = tuple(kinds[dict(table.dtypes)[c]] for c in columns)
    bits = min(max(rows // SHARD_ROWS, 1).bit_length(), key_bits)
    shift = key_bits - bits
    folder = f"{checkpoint_dir(table.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"

    def write(batches):
        system, local = _filesystem(folder)
        system.create_dir(local, recursive=True)
        for part in whole_groups(batches, ["shard"]):
            bounds = group_bounds(part, ["shard"])
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                own = part.slice(lo, hi - lo)
                keys = own["key"].to_numpy().view(np.uint64)
                order = np.argsort(keys)
                file = f"{uuid.uuid4().hex}.bin"
                with system.open_output_stream(f"{local}/{file}") as out:
                    out.write(keys[order].tobytes())
                    for column, kind in zip(columns, types):
                        out.write(own[column].to_numpy()[order].astype(kind).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own["shard"][0].as_py()]), pa.array([f"{folder}/{file}"]), pa.array([len(keys)])],
                    names=["shard", "path", "rows"])

    sharded = table.withColumn("shard", F.shiftrightunsigned("key", shift) if shift < 64 else F.lit(0).cast("long"))
    listed = materialize(sharded.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        write, "shard long, path string, rows long"), f"{name}-shards")
    shards, first = {}, 0
    for row in listed.orderBy("shard").collect():  # one row per million keys
        shards[row["shard"]] = Shard(row["path"], first, row["rows"])
        first += row["rows"]
    return SortedArrays(shards, shift, types)
