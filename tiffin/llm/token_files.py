"""File-level access to a token store from a single task or data loader. All numbers are little-endian.

``shards/N.ids``
    Raw token ids of consecutive documents.
``index/N.mph``
    The index of the keys that hash to this partition: the pilots of their minimal perfect hash function, followed by
    one :data:`SLOT_TYPE` record per key. Only key fingerprints are stored, not the keys themselves.
``manifest.json``
    The fields of :class:`TokenFiles`. It is written last, so a store without it is incomplete.

A key consists of a ``doc_id`` and a ``copy`` number, the zero-based index among documents with that id.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs

from tiffin.llm import perfect_hash
from tiffin.llm.perfect_hash import PILOT_TYPE

MANIFEST_FILE = "manifest.json"
SLOT_TYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<i8"), ("shard", "<i4")]
)

# The seed of Spark's xxhash64, which jobs use to assign keys to index partitions.
_SPARK_SEED = 42


@dataclass(frozen=True)
class TokenFiles:
    """Reads and writes the files under ``location``, an absolute path or a URI that PyArrow can open.

    Attributes:
        id_type: The NumPy dtype of the stored token ids.
        shard_starts: The global token offset at which each shard starts.
        part_sizes: The number of keys in each index partition.
    """

    location: str
    id_type: str
    shard_starts: Sequence[int] = ()
    part_sizes: Sequence[int] = ()

    @classmethod
    def open(cls, location: str) -> "TokenFiles":
        """Open a completed store. No Spark session is required."""
        filesystem, root = fs.FileSystem.from_uri(location)
        with filesystem.open_input_stream(f"{root}/{MANIFEST_FILE}") as manifest:
            return cls(location, **json.load(manifest))

    def manifest(self) -> str:
        """Return the JSON manifest that :meth:`open` reads."""
        return json.dumps(
            {name: value for name, value in vars(self).items() if name != "location"}
        )

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is missing. Takes three reads: pilot, slot and ids."""
        partition_id = _spark_hash(doc_id, copy) % len(self.part_sizes)
        if not (size := self.part_sizes[partition_id]):
            return None
        key = _keys_to_uint64(
            pa.record_batch({"doc_id": pa.array([doc_id], pa.int64()), "copy": [copy]})
        )
        with self._reading(_index_file(partition_id)) as index:
            pilot = _read_array(
                index, PILOT_TYPE, perfect_hash.compute_buckets(key, size)[0], 1
            )
            slot = _read_array(
                index,
                SLOT_TYPE,
                perfect_hash.compute_slots(key, pilot, size)[0],
                1,
                _slots_offset(size),
            )[0]
        if slot["fingerprint"] != perfect_hash.compute_fingerprints(key)[0]:
            return None
        (ids,) = self.read_ids(slot["shard"], [(slot["offset"], slot["n_tokens"])])
        return ids

    def locate(
        self, partition_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Look up batches of keys in one index partition, yielding the matched keys and their slots."""
        if not (size := self.part_sizes[partition_id]):
            return
        with self._reading(_index_file(partition_id)) as index:
            pilots = _read_array(index, PILOT_TYPE, 0, perfect_hash.bucket_count(size))
            slots = _read_array(index, SLOT_TYPE, 0, size, _slots_offset(size))
        for batch in batches:
            keys = _keys_to_uint64(batch)
            candidates = slots[
                perfect_hash.compute_slots(
                    keys, pilots[perfect_hash.compute_buckets(keys, size)], size
                )
            ]
            is_match = candidates["fingerprint"] == perfect_hash.compute_fingerprints(
                keys
            )
            yield batch.filter(is_match), candidates[is_match]

    def read_ids(
        self, shard: int, ranges: Sequence[tuple[int, int]]
    ) -> Iterator[np.ndarray]:
        """Yield the token ids in each ``(offset, length)`` range of a shard."""
        with self._reading(shard_file(shard)) as file:
            for offset, length in ranges:
                yield _read_array(file, np.dtype(self.id_type), offset, length)

    def write_index(self, partition_id: int, entries: pa.RecordBatch) -> None:
        """Write an index partition from all its keys, each with its ``shard``, ``offset`` and ``n_tokens``."""
        keys = _keys_to_uint64(entries)
        size = entries.num_rows
        pilots = perfect_hash.find_pilots(keys)
        slot_indices = perfect_hash.compute_slots(
            keys, pilots[perfect_hash.compute_buckets(keys, size)], size
        )
        slots = np.empty(size, SLOT_TYPE)
        slots["fingerprint"][slot_indices] = perfect_hash.compute_fingerprints(keys)
        for field in ("shard", "offset", "n_tokens"):
            slots[field][slot_indices] = entries[field].to_numpy()
        with self.writing(_index_file(partition_id)) as file:
            file.write(pilots.tobytes() + slots.tobytes())

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a file for an atomic write. A retried task overwrites it with the same content."""
        filesystem, root = fs.FileSystem.from_uri(self.location)
        parent_dir = f"{root}/{name}".rpartition("/")[0]
        temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(temp_path) as file:
            yield file
        filesystem.move(temp_path, f"{root}/{name}")

    def _reading(self, name: str) -> pa.NativeFile:
        filesystem, root = fs.FileSystem.from_uri(self.location)
        return filesystem.open_input_file(f"{root}/{name}")


def shard_file(shard: int) -> str:
    """Return a shard's path relative to the store root."""
    return f"shards/{shard:06d}.ids"


def _index_file(partition_id: int) -> str:
    return f"index/{partition_id:06d}.mph"


def _slots_offset(partition_size: int) -> int:
    return perfect_hash.bucket_count(partition_size) * PILOT_TYPE.itemsize


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    data = file.read_at(
        int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, int(count))


def _keys_to_uint64(keys: pa.RecordBatch) -> np.ndarray:
    is_null_id = keys["doc_id"].is_null().to_numpy(zero_copy_only=False)
    words = [
        keys["doc_id"].fill_null(0).to_numpy(),
        2 * keys["copy"].to_numpy() + is_null_id,
    ]
    return np.stack(words, axis=1).astype(np.uint64)


def _spark_hash(*values: int | None) -> int:
    state = _SPARK_SEED
    for value in values:
        if value is not None:
            state = xxhash.xxh64_intdigest(
                int(value).to_bytes(8, "little", signed=True), state
            )
    return int(np.uint64(state).astype(np.int64))
