"""Custom keyed state: fold each key's new values into its previous state.

The built-in aggregates cover sums and counts.  For any other fold, a user
function receives a key, the key's new rows of this micro-batch (as pandas
frames) and its previous state, and returns the new state and output rows;
``applyInPandasWithState`` keeps the state in the checkpointed state store.
Keys without new rows are not called.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupStateTimeout

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE = "spark.sql.shuffle.partitions"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which timers and state maps need.

    Every batch starts a task for each state partition, even for a few rows.  ``partitions``
    sets their number, by default that of any shuffle; a query keeps its first one for good.
    """
    settings = {STATE_STORE: ROCKSDB} | ({SHUFFLE: str(partitions)} if partitions else {})
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


# fold(key, new_values, previous_state_or_None) -> new_state
Fold = Callable[[tuple, pd.Series, object], object]


def update_state_by_key(stream: DataFrame, key: str, value: str, fold: Fold,
                        state_type: str = "bigint", output_type: str = "bigint") -> DataFrame:
    """``key, state`` after each batch, for keys that had new rows.

    The state schema is one column ``state`` of ``state_type``.
    """
    def step(k: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        previous = state.get[0] if state.exists else None
        values = pd.concat([f[value] for f in frames], ignore_index=True)
        current = fold(k, values, previous)
        state.update((current,))
        yield pd.DataFrame({key: [k[0]], "state": [current]})

    return stream.groupBy(key).applyInPandasWithState(
        step,
        outputStructType=f"{key} string, state {output_type}",
        stateStructType=f"state {state_type}",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def running_sum(_key: Sequence, values: pd.Series, previous) -> int:
    """The classic fold: new values added to the previous total."""
    return int(values.sum()) + int(previous or 0)
