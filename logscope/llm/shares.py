"""Numbers that travel in packs: very many keys, grouped without a row for each.

Keys are dealt by their first bits into 2 ** SHARES shares. A task packs what it
has of a share into one row, and equal keys of all tasks meet in the same share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHARES = 10
#: Columns of the packs.
PACKS = "share int, keys binary, amounts binary"


def packed(keys: np.ndarray, amounts: np.ndarray) -> pa.RecordBatch:
    """One row for every share that has any of the ``keys``, which are sorted."""
    limits = np.arange(1, 1 << SHARES, dtype=np.uint64) << np.uint64(64 - SHARES)
    cuts = np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]])
    own = np.flatnonzero(cuts[1:] > cuts[:-1])
    slices = list(zip(cuts[own].tolist(), cuts[own + 1].tolist()))
    packs = [pa.array([numbers[a:b].tobytes() for a, b in slices], pa.binary()) for numbers in (keys, amounts)]
    return pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), *packs], names=["share", "keys", "amounts"])


def unpacked(share: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a share and their amounts."""
    keys, amounts = (b"".join(share[name].to_pylist()) for name in ("keys", "amounts"))
    return np.frombuffer(keys, np.uint64), np.frombuffer(amounts, np.int64)
