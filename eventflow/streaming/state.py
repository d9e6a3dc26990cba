"""Per-key ordered state for streams: the running operators in continuous form.

Each function groups a stream by key with ``applyInPandasWithState``.  In a
micro-batch a key's new rows are sorted by the arrival order (a batch may
deliver them unordered), folded from the state left by earlier batches, and
emitted one output row per input row; the new state is stored in the state
store and comes back from the checkpoint after a restart.  Only one batch of
one key is ever in memory, so the work per task is bounded by the trigger
size, not by the key's history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# State stores: RocksDB keeps large per-key state off the JVM heap, and a batch commits only its changes.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_stream_settings(spark) -> None:
    for k, v in STREAM_SETTINGS.items():
        spark.conf.set(k, v)


Fold = Callable[[pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple]]


def ordered_fold(stream: DataFrame, keys: list[str], order: list[str], fold: Fold,
                 out_schema: T.StructType, state_schema: T.StructType) -> DataFrame:
    """Fold each key's rows in ``order`` with state carried across micro-batches.

    ``fold(rows, state)`` gets the key's rows of this batch sorted by ``order``
    and the previous state tuple (``None`` for a new key), and returns the
    output rows and the new state tuple.
    """
    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = list(chunks)
        rows = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        idx = np.lexsort([rows[c].to_numpy() for c in reversed(order)])
        rows = rows.take(idx).reset_index(drop=True)
        prev = state.get if state.exists else None
        out, new = fold(rows, prev)
        state.update(new)
        yield out

    return stream.groupBy(*keys).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


VAL, HAS = "_v", "_has"


def split_nulls(df: DataFrame, value: str) -> DataFrame:
    """Carry a nullable long as ``_v`` (null as 0) and ``_has`` (not null).

    Pandas would turn a nullable long column into doubles, losing precision
    above 2**53; two non-null columns cross the Arrow boundary exactly.
    """
    from pyspark.sql import functions as F
    return (df.withColumn(VAL, F.coalesce(F.col(value), F.lit(0)).cast("bigint"))
            .withColumn(HAS, F.col(value).isNotNull()).drop(value))


def join_nulls(df: DataFrame, value: str) -> DataFrame:
    """Undo :func:`split_nulls`."""
    from pyspark.sql import functions as F
    return df.withColumn(value, F.when(F.col(HAS), F.col(VAL))).drop(VAL, HAS)


def running_sum_fold(out: str, keep: list[str]) -> Fold:
    """Cumulative sum of non-null values; 0 before any."""
    def fold(rows: pd.DataFrame, prev: tuple | None):
        base = int(prev[0]) if prev else 0
        sums = base + np.cumsum(rows[VAL].to_numpy(dtype="int64"))
        res = rows[keep].copy()
        res[out] = sums
        return res, (int(sums[-1]),)
    return fold


def count_window_fold(size: int, keep: list[str]) -> Fold:
    """Sum of the key's last ``size`` rows on every row (shorter at the start).

    The state holds the last ``size - 1`` rows as values and not-null flags.
    Sums are null when every row in the window has a null value.
    """
    def fold(rows: pd.DataFrame, prev: tuple | None):
        pv = list(prev[0]) if prev else []
        pm = list(prev[1]) if prev else []
        vals = np.concatenate([np.array(pv, dtype="int64"), rows[VAL].to_numpy(dtype="int64")])
        mask = np.concatenate([np.array(pm, dtype=bool), rows[HAS].to_numpy(dtype=bool)])
        csum = np.concatenate([[0], np.cumsum(vals)])
        ccnt = np.concatenate([[0], np.cumsum(mask.astype("int64"))])
        idx = np.arange(len(pv), len(vals))
        lo = np.maximum(idx + 1 - size, 0)
        res = rows[keep].copy()
        res["window_rows"] = (idx + 1 - lo).astype("int32")
        res["window_sum"] = csum[idx + 1] - csum[lo]
        res["window_has"] = (ccnt[idx + 1] - ccnt[lo]) > 0
        k = size - 1
        tail_v = vals[len(vals) - k:].tolist() if k else []
        tail_m = mask[len(mask) - k:].tolist() if k else []
        return res, (tail_v, tail_m)
    return fold
