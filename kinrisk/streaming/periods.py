"""Stateful streaming merge of periods, such as episodes or spells.

The state for each key is its merged periods. Keys are hashed into groups that share one state row,
because a pandas call costs far more than merging a single key. Each micro-batch updates only the
groups it has rows for and writes a change log: ``change`` is 1 for an inserted period and -1 for a
deleted one. A late row that bridges two periods therefore emits three rows, and no file is ever
rewritten. Log files are compacted into a snapshot as they accumulate, so reads stay fast.

Late data is always accepted, so state never expires. State size is bounded by one period per two
days for each key, regardless of the number of input rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    date_from_unix_date,
    from_json,
    pmod,
    struct,
    to_json,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kinrisk.sources import files
from kinrisk.sources.delivery_table import partition_by_year
from kinrisk.streaming.arrivals import StreamingTable, resumable_writer
from kinrisk.streaming.change_log import ChangeLog

FILES_PER_SNAPSHOT = 1000

# At 100 million periods, this gives about 200 KB of periods per state row.
KEY_GROUPS = 16_384

_PERIOD_COLUMNS = ["first", "last", "n_records"]
_PERIODS_SCHEMA = "key string, first int, last int, n_records long"
_STATE_SCHEMA = "keys array<string>, periods binary"
_STATE_DTYPE = "<i8"
_DAY_BITS = 32


def stream_periods(
    periods: DataFrame,
    keys: Sequence[str],
    folder: str,
    gap_days: int,
    every: str | None = None,
    n_groups: int = KEY_GROUPS,
) -> StreamingTable:
    """Write a stream's :func:`period_changes` to a change log in ``folder``, exactly once.

    The resulting table has the ``keys``, ``dtstart``, ``dtend`` and ``n_records`` columns. Resuming
    with different ``keys``, ``gap_days`` or ``n_groups`` fails. On resume, and while awaiting the
    result, the log is compacted into a snapshot once it has ``FILES_PER_SNAPSHOT`` new files.
    """
    spark = periods.sparkSession
    settings = {"keys": list(keys), "gap_days": gap_days, "n_groups": n_groups}
    files.publish_or_verify_json(spark, f"{folder}/settings.json", settings)
    changes = period_changes(periods, keys, gap_days, n_groups)
    change_log = ChangeLog(
        spark, folder, changes.drop("change").schema, partition_by_year("year(dtstart)")
    )
    compact_log = partial(change_log.fold, FILES_PER_SNAPSHOT)
    compact_log()
    query = resumable_writer(changes, folder, every).start(change_log.sink, "parquet")
    return StreamingTable(query, change_log.read, upkeep=compact_log)


def period_changes(
    periods: DataFrame, keys: Sequence[str], gap_days: int, n_groups: int = KEY_GROUPS
) -> DataFrame:
    """Return the change stream of each key's periods, merged across gaps of up to ``gap_days``.

    Null is treated as a regular key. Periods with null or reversed dates are dropped. A higher
    ``n_groups`` rewrites less state for small batches but makes more pandas calls for large ones.
    """
    # Serialize keys as JSON so that nulls and 64-bit precision survive the pandas conversion.
    encoded_periods = periods.where("dtstart <= dtend").select(
        to_json(struct(*keys)).alias("key"),
        unix_date("dtstart").alias("first"),
        unix_date("dtend").alias("last"),
    )
    changes = (
        encoded_periods.mapInArrow(
            partial(_premerge_batches, gap_days), _PERIODS_SCHEMA
        )
        .withColumn("key_group", pmod(xxhash64("key"), n_groups))
        .groupBy("key_group")
        .applyInPandasWithState(
            partial(_update_group_state, gap_days),
            f"{_PERIODS_SCHEMA}, change int",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return changes.withColumn(
        "key", from_json("key", periods.select(*keys).schema)
    ).select(
        "key.*",
        date_from_unix_date("first").alias("dtstart"),
        date_from_unix_date("last").alias("dtend"),
        "n_records",
        "change",
    )


def _premerge_batches(
    gap_days: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge periods within each Arrow batch before the shuffle to reduce skew from hot keys."""
    for batch in filter(len, batches):
        encoded_keys = batch["key"].dictionary_encode()
        columns = [
            encoded_keys.indices,
            batch["first"],
            batch["last"],
            np.ones(len(batch), np.int64),
        ]
        key_ids, first, last, n_records = _merge_periods(
            np.column_stack(columns), gap_days
        ).T
        bounds = first.astype(np.int32), last.astype(np.int32)
        yield pa.record_batch(
            [encoded_keys.dictionary.take(key_ids), *bounds, n_records],
            ["key", *_PERIOD_COLUMNS],
        )


def _update_group_state(
    gap_days: int,
    _group: tuple[int],
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Merge new periods into a key group's state and yield the changes.

    Each stored period references its key by index into the state's key list.
    """
    stored_keys, stored_bytes = state.get if state.exists else ([], b"")
    key_to_id = {key: key_id for key_id, key in enumerate(stored_keys)}
    previous = merged = np.frombuffer(stored_bytes, _STATE_DTYPE).reshape(
        -1, 1 + len(_PERIOD_COLUMNS)
    )
    for batch in batches:
        key_ids = [
            key_to_id.setdefault(key, len(key_to_id)) for key in batch["key"].tolist()
        ]
        incoming = np.column_stack(
            [key_ids, *(batch[name].to_numpy(np.int64) for name in _PERIOD_COLUMNS)]
        )
        merged = _merge_periods(np.vstack([merged, incoming]), gap_days)
    state.update((list(key_to_id), merged.astype(_STATE_DTYPE).tobytes()))

    # Each previous period is contained in the last merged period that starts on or before it.
    enclosing_indices = (
        np.searchsorted(
            _encode_start_keys(merged), _encode_start_keys(previous), side="right"
        )
        - 1
    )
    is_unchanged = (merged[enclosing_indices] == previous).all(axis=1)
    deleted = previous[~is_unchanged]
    inserted = np.delete(merged, enclosing_indices[is_unchanged], axis=0)
    key_ids, *period_columns = np.vstack([deleted, inserted]).T
    yield pd.DataFrame(
        {
            "key": np.array(list(key_to_id), object)[key_ids],
            **dict(zip(_PERIOD_COLUMNS, period_columns, strict=True)),
            "change": np.repeat([-1, 1], [len(deleted), len(inserted)]),
        }
    )


def _merge_periods(periods: np.ndarray, gap_days: int) -> np.ndarray:
    """Merge (key ID, first day, last day, record count) rows, returning them sorted by key and day."""
    key_ids, first, last, n_records = periods[np.argsort(_encode_start_keys(periods))].T
    offset = key_ids << _DAY_BITS
    running_max_end = np.maximum.accumulate(offset + last) - offset
    is_new_period = (key_ids[1:] != key_ids[:-1]) | (
        first[1:] - running_max_end[:-1] > gap_days + 1
    )
    start_indices = np.flatnonzero(np.append(True, is_new_period))
    end_days = np.maximum.reduceat(last, start_indices)
    return np.column_stack(
        [
            key_ids[start_indices],
            first[start_indices],
            end_days,
            np.add.reduceat(n_records, start_indices),
        ]
    )


def _encode_start_keys(periods: np.ndarray) -> np.ndarray:
    """Pack each period's key ID and first day into one integer that sorts by key, then day."""
    return (periods[:, 0] << _DAY_BITS) + periods[:, 1]
