"""The map-reduce step of iterative training: aggregate arrays over all rows, then compute results from the totals."""

import gc
import io
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from types import FunctionType

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wayrank.schemas import LONG, struct
from wayrank.session import get_cores_per_step
from wayrank.sources.workspace import Checkpoint

KeyedArrays = Iterable[tuple[int, np.ndarray]]
MergeFunction = Callable[[int, list[np.ndarray]], np.ndarray]
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Each task's shuffle output has a fixed size, so very small tasks would write more than they read.
_MIN_ROWS_PER_TASK = 4_000
_MAX_ROWS_PER_TASK = 2_000_000

# Above this many tasks, aggregate in two stages so that no reducer has to read from every task.
_FAN_IN = 256

# A scan allocates far fewer objects than this, so only newly imported modules exceed the threshold.
_MAX_COLLECTED_OBJECTS = 20_000

# After freeing a block of this size, the C allocator retains up to twice as much freed memory for reuse.
_RETAINED_MEMORY_BYTES = 31 << 20

_KEYED_ARRAY_SCHEMA = struct(key=LONG, array=BinaryType())
_ARRAYS_PER_BATCH = 4
_ARRAYS_PER_MERGE = 16


def choose_partition_count(
    df: DataFrame, rows: int, min_rows: int = _MIN_ROWS_PER_TASK, overbooking: int = 1
) -> int:
    """Choose the number of partitions for the given number of training rows.

    Concurrent fits share cores. A fit that often leaves its cores idle can oversubscribe by the ``overbooking`` factor.
    """
    spark = df.sparkSession
    cores = min(
        overbooking * get_cores_per_step(spark), spark.sparkContext.defaultParallelism
    )
    return max(
        2, min(cores, math.ceil(rows / min_rows)), math.ceil(rows / _MAX_ROWS_PER_TASK)
    )


class TrainingRows:
    """Training data checkpointed for repeated scans. ``tasks`` is the number of partitions feeding each aggregate."""

    def __init__(self, df: DataFrame, tasks: int, fan_in: int = _FAN_IN):
        self._stored = Checkpoint(df)
        self.frame = self._stored.frame
        self.tasks = tasks
        self.fan_in = fan_in
        self._code: dict[object, bytes] = {}

    def updated(
        self, transform: Callable[[pa.RecordBatch], pa.RecordBatch]
    ) -> "TrainingRows":
        """Apply ``transform`` to each batch, checkpoint the result and release the previous checkpoint."""
        transformed_df = self.frame.mapInArrow(
            lambda batches: map(transform, batches), self.frame.schema
        )
        updated_rows = TrainingRows(transformed_df, self.tasks, self.fan_in)
        self._stored.release()
        return updated_rows

    def scan(
        self,
        map_batch: Callable[[pa.RecordBatch], KeyedArrays],
        num_keys: int,
        finalize: Callable[[int, np.ndarray], np.ndarray] = lambda key, total: total,
        combine: MergeFunction = lambda key, partials: sum(partials),
    ) -> dict[int, np.ndarray]:
        """Apply ``map_batch`` to each batch, ``combine`` the arrays by key and return each key's ``finalize`` result.

        Each task emits one array per key. The keys are partitioned across reducers, where ``finalize`` runs.
        """

        def aggregate(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
            return _merge_by_key(
                (pair for batch in batches for pair in map_batch(batch)), combine
            )

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _serialize_arrays(
                _merge_by_key(_deserialize_arrays(batches), combine)
            )

        def merge_and_finalize(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_arrays(
                {
                    key: finalize(key, total)
                    for key, total in _merge_by_key(
                        _deserialize_arrays(batches), combine
                    ).items()
                }
            )

        sums_df = self.frame.mapInArrow(
            self._shipped(lambda batches: _serialize_arrays(aggregate(batches))),
            _KEYED_ARRAY_SCHEMA,
        )
        num_reducers = min(self.tasks, num_keys)
        if self.tasks > self.fan_in:
            salted_df = sums_df.withColumn(
                "team", F.expr(f"spark_partition_id() div {self.fan_in}")
            )
            num_combiners = num_reducers * math.ceil(self.tasks / self.fan_in)
            sums_df = salted_df.repartition(num_combiners, "key", "team").mapInArrow(
                self._shipped(merge), _KEYED_ARRAY_SCHEMA
            )
        return _collect_decisions(
            sums_df.repartition(num_reducers, "key").mapInArrow(
                self._shipped(merge_and_finalize), _KEYED_ARRAY_SCHEMA
            )
        )

    def _shipped(self, transform: BatchTransform) -> BatchTransform:
        """Pre-pickle ``transform``, reusing the pickled code cached by earlier scans."""
        _CodePickleCache(buffer := io.BytesIO(), self._code).dump(transform)
        pickled = buffer.getvalue()
        return lambda batches: pickle.loads(pickled)(batches)


class _CodePickleCache(cloudpickle.Pickler):
    """Pickler that caches this package's classes and named functions, since all cores sit idle during pickling."""

    def __init__(self, file: io.BytesIO, code: dict[object, bytes]):
        super().__init__(file)
        self._code = code

    def reducer_override(self, obj: object):
        is_named = isinstance(obj, type | FunctionType) and "<" not in obj.__qualname__
        if not is_named or not str(obj.__module__).startswith(__package__):
            return super().reducer_override(obj)
        if obj not in self._code:
            self._code[obj] = cloudpickle.dumps(obj)
        return pickle.loads, (self._code[obj],)


def _collect_decisions(results_df: DataFrame) -> dict[int, np.ndarray]:
    """Collect the results by key. Shuffle files are cleaned up immediately because hundreds more shuffles follow."""
    rdd = results_df.rdd
    results = {key: pickle.loads(payload) for key, payload in sorted(rdd.collect())}
    rdd.cleanShuffleDependencies()
    return results


def _merge_by_key(arrays: KeyedArrays, combine: MergeFunction) -> dict[int, np.ndarray]:
    _tune_worker_memory()
    pending = {}
    for key, array in arrays:
        partials = pending.setdefault(key, [])
        partials.append(array)
        if len(partials) == _ARRAYS_PER_MERGE:
            partials[:] = [combine(key, partials)]
    return {
        key: combine(key, partials) if len(partials) > 1 else partials[0]
        for key, partials in pending.items()
    }


def _tune_worker_memory() -> None:
    """Reduce garbage collection and allocation overhead, which can take longer than a short task itself.

    Exclude imported modules from the collection that follows each task, and make the allocator reuse array
    memory instead of requesting fresh pages from the OS for each array.
    """
    np.empty(_RETAINED_MEMORY_BYTES, np.uint8)
    if len(gc.get_objects()) > _MAX_COLLECTED_OBJECTS:
        gc.collect()
        gc.freeze()


def _serialize_arrays(arrays: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    keys = list(arrays)
    for start in range(0, len(keys), _ARRAYS_PER_BATCH):
        chunk = keys[start : start + _ARRAYS_PER_BATCH]
        yield pa.record_batch(
            {
                "key": chunk,
                "array": [pickle.dumps(arrays.pop(key), protocol=5) for key in chunk],
            }
        )


def _deserialize_arrays(batches: Iterator[pa.RecordBatch]) -> KeyedArrays:
    for batch in batches:
        for key, payload in zip(batch["key"].to_pylist(), batch["array"]):
            array = pickle.loads(payload.as_buffer())
            yield key, (
                array if array.dtype.names else array.astype(np.float64, copy=False)
            )
