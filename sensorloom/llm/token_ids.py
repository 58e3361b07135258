"""Array and binary output formats for a document's token ids."""

from __future__ import annotations

import pyarrow as pa

from sensorloom.llm.arrays import RaggedArray

TOKEN_IDS_SCHEMA = "ids array<int>, id_bytes binary"


def id_columns(ids: RaggedArray) -> dict[str, pa.Array]:
    """Return ``ids`` as arrays for SQL and ``id_bytes`` as little-endian int32 for data loaders."""
    int32_ids = ids.with_values(ids.values.astype("<i4", copy=False))
    return {"ids": int32_ids.to_lists(), "id_bytes": int32_ids.to_binary()}
