"""Token store file format, which training jobs can read without Spark.

* ``shard-*.bin``: raw little-endian token ids, concatenated across documents.
* ``index-*.bin``: for one partition of the keys, the lengths of the three perfect hash arrays, the
  arrays themselves (all as 64-bit integers), and then one :data:`SLOT` per key.
* ``manifest.json``: the token id dtype and the ordered shard and index file names.

Data files have unique names and the manifest is written last, so task retries are safe and a store
without a manifest is incomplete. A key is the MD5 digest of ``doc_id#copy``, where ``copy`` numbers
the rows that share an id. For a null id, the ``doc_id#`` prefix is omitted.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from sensorloom.llm.perfect_hash import ABSENT, PerfectHash

MANIFEST = "manifest.json"
# The fingerprint is the second half of the key, used to reject keys that are not in the store.
SLOT = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
# Number of leading key bytes, read as a big-endian integer, that determine the index partition.
ROUTING_BYTES = 4

_ARRAY_DTYPES = ("<u8", "<i8", "<i8")
_HASH_FUNCTION_CACHE_SIZE = 64


@dataclass(frozen=True)
class Manifest:
    """Token store metadata. ``starts`` holds the global token offset of each shard."""

    id_type: str
    shards: list[str]
    starts: list[int]
    indexes: list[str | None]


class TokenStoreReader:
    """Reader for a completed store. A key lookup takes one slot read and one shard read."""

    def __init__(self, uri: str, manifest: Manifest | None = None) -> None:
        self._system, self._folder = _resolve_uri(uri)
        self.manifest = manifest or self._read_manifest()
        self._function = lru_cache(_HASH_FUNCTION_CACHE_SIZE)(self._read_function)
        self._all_slots = lru_cache(1)(self._read_slots)

    def get(self, doc_id: int | str | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store."""
        raw_key = str(copy) if doc_id is None else f"{doc_id}#{copy}"
        key = hashlib.md5(raw_key.encode(), usedforsecurity=False).digest()
        partition = int.from_bytes(key[:ROUTING_BYTES]) % len(self.manifest.indexes)
        (slot,) = self.locate(partition, np.frombuffer(key, "<u8").reshape(1, 2))
        if slot["shard"] == ABSENT:
            return None
        return self.read(
            slot["shard"], np.array([slot["offset"]]), np.array([slot["n_tokens"]])
        )

    def locate(self, partition: int, keys: np.ndarray) -> np.ndarray:
        """Look up the slots for keys in one index partition; missing keys get shard ABSENT."""
        slots = np.zeros(len(keys), SLOT)
        slots["shard"] = ABSENT
        if self.manifest.indexes[partition]:
            slot_ids = self._function(partition).numbers(keys).clip(0)
            if len(keys) == 1:
                candidates = self._read_slots(
                    partition, first=int(slot_ids[0]), count=1
                )
            else:
                candidates = self._all_slots(partition)[slot_ids]
            is_stored = candidates["fingerprint"] == keys[:, 1]
            slots[is_stored] = candidates[is_stored]
        return slots

    def read(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read and concatenate token ranges from one shard, coalescing adjacent reads."""
        dtype = np.dtype(self.manifest.id_type)
        starts = offsets * dtype.itemsize
        ends = (offsets + lengths) * dtype.itemsize
        is_read_start = np.concatenate([[True], starts[1:] != ends[:-1]])
        byte_ranges = zip(
            starts[is_read_start].tolist(), ends[np.roll(is_read_start, -1)].tolist()
        )
        with self._open(self.manifest.shards[shard]) as file:
            content = b"".join(
                file.read_at(end - start, start) for start, end in byte_ranges
            )
        return np.frombuffer(content, dtype, lengths.sum())

    def _read_manifest(self) -> Manifest:
        with self._open(MANIFEST) as file:
            return Manifest(**json.loads(file.read()))

    def _read_function(self, partition: int) -> PerfectHash:
        with self._open(self.manifest.indexes[partition]) as file:
            lengths = np.frombuffer(file.read(8 * len(_ARRAY_DTYPES)), "<i8").tolist()
            buffers = [file.read(8 * length) for length in lengths]
        return PerfectHash(*map(np.frombuffer, buffers, _ARRAY_DTYPES))

    def _read_slots(
        self, partition: int, first: int = 0, count: int | None = None
    ) -> np.ndarray:
        header_bytes = sum(8 + array.nbytes for array in self._function(partition))
        with self._open(self.manifest.indexes[partition]) as file:
            file.seek(header_bytes + first * SLOT.itemsize)
            return np.frombuffer(file.read(count and count * SLOT.itemsize), SLOT)

    def _open(self, filename: str) -> pa.NativeFile:
        return self._system.open_input_file(f"{self._folder}/{filename}")


def create_file(uri: str, prefix: str, file_number: int) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in the store and return its name and output stream."""
    filesystem, directory = _resolve_uri(uri)
    filename = f"{prefix}-{file_number:06d}-{uuid.uuid4().hex}.bin"
    return filename, filesystem.open_output_stream(
        f"{directory}/{filename}", compression=None
    )


def write_index(uri: str, partition: int, keys: np.ndarray, locations: pa.Table) -> str:
    """Write an index of each key's ``shard``, ``offset`` and ``n_tokens``; return the file name."""
    perfect_hash = PerfectHash.build(keys)
    slots = np.empty(len(keys), SLOT)
    slot_ids = perfect_hash.numbers(keys)
    slots["fingerprint"][slot_ids] = keys[:, 1]
    for field in SLOT.names[1:]:
        slots[field][slot_ids] = locations[field].to_numpy()
    filename, file = create_file(uri, "index", partition)
    with file:
        for array in (
            np.array(list(map(len, perfect_hash)), "<i8"),
            *perfect_hash,
            slots,
        ):
            file.write(array.tobytes())
    return filename


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path, adding the percent-encoding Arrow expects but Spark omits."""
    if not urlsplit(uri).scheme:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))
