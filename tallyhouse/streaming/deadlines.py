"""Alerts for checkouts that miss their payment deadline, using keyed state with event-time timeouts.

Checkouts and captures are unioned into one stream of entries, keyed by checkout id. A checkout's entries are buffered
in state until the watermark, which follows the slower source, passes its deadline. A timeout then fires: the checkout
is evaluated and its entries are emitted. A call into Python costs far more than evaluating a checkout, so each range
of ids shares one state and timeout, and evaluation is vectorized. Every entry is emitted exactly once, to one of three
tables:

- ``alerts``: checkouts that were not paid in full by their deadline;
- ``settled``: all other evaluated checkouts, and the captures that were counted;
- ``set_aside``: entries that missed the deadline, by event time or by arrival, and captures that matched no open
  checkout or exceeded its state limit.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    timestamp_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyhouse.functions.times import (
    MICROSECOND,
    format_duration,
    from_micros,
    to_micros,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.catalog import stream_table
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.workspace import materialize, resolve_store_folder
from tallyhouse.streaming.running import run_streams, write_parquet_stream

OUTPUT_TABLES = ("alerts", "settled", "set_aside")
# Maximum number of captures buffered in state per checkout.
MAX_CAPTURES = 32


class _Entries(NamedTuple):
    """A columnar batch of checkouts (time placed, amount due) and captures (time paid, amount paid).

    Entries are sorted by checkout id. Within an id, the captures come first, ordered by time, and the checkout last.
    """

    checkout_id: np.ndarray
    is_checkout: np.ndarray
    payment_id: np.ndarray
    micros: np.ndarray
    cents: np.ndarray

    def merged(self, pdf: pd.DataFrame) -> "_Entries":
        """Return the sorted, deduplicated union of these entries and those in ``pdf``."""
        combined = np.concatenate(
            [self, [pdf[name].to_numpy() for name in self._fields]],
            axis=1,
            dtype=np.int64,
        )
        checkout_id, is_checkout, payment_id, micros, cents = combined
        combined = combined[
            :, np.lexsort((cents, payment_id, micros, is_checkout, checkout_id))
        ]
        return _Entries(
            *combined[
                :, np.append(True, (combined[:, 1:] != combined[:, :-1]).any(axis=0))
            ]
        )

    def split(self, mask: np.ndarray) -> tuple["_Entries", "_Entries"]:
        """Split the entries into those selected by ``mask`` and the rest."""
        return _Entries(*(column[mask] for column in self)), _Entries(
            *(column[~mask] for column in self)
        )

    def places(self) -> np.ndarray:
        """Return each entry's zero-based position within its checkout id."""
        return np.arange(len(self.checkout_id)) - self.checkout_id.searchsorted(
            self.checkout_id
        )

    def lasts(self) -> np.ndarray:
        """Return, for each entry, the index of the last entry with the same checkout id."""
        return self.checkout_id.searchsorted(self.checkout_id, side="right") - 1

    def deadlines(self, patience: int) -> np.ndarray:
        """Return each entry's deadline. Until a checkout arrives, its latest capture stands in for the time placed."""
        return self.micros[self.lasts()] + patience


_ALERT, _SETTLED, _SET_ASIDE = range(len(OUTPUT_TABLES))
_OUTPUT_COLUMNS = pd.Index([*_Entries._fields, "table", "captured_cents"])
_STATE_SCHEMA = ", ".join(f"{name} array<bigint>" for name in _Entries._fields)
_OVERFLOW_LANES = 64


def unpaid_checkouts(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    time_to_pay: timedelta = timedelta(minutes=8),
    wait: timedelta = timedelta(minutes=2),
    ids_per_state: int = 1024,
) -> DataFrame:
    """Raise an alert for each checkout that isn't paid in full within ``time_to_pay`` of being placed.

    An alert is written as soon as both sources have advanced ``wait`` past the deadline, and is never updated. The
    result lists the current alerts as if both streams had ended: open checkouts are evaluated too, and checkouts with
    rows in ``set_aside`` are re-evaluated. It therefore depends only on event time, not on batching, restarts or
    duplicates.

    ``captured_cents`` sums the captures up to the deadline. ``n_late`` and ``late_cents`` cover later captures, which
    never retract an alert. A checkout with a null or non-positive total raises no alert. Parameters must not change
    between runs that share a ``store``.
    """
    folder = resolve_store_folder(spark, store, "unpaid-checkouts")
    patience = time_to_pay // MICROSECOND
    checkouts = _select_entries(
        stream_table(spark, data_dir, "checkouts"),
        1,
        lit(0),
        "placed_at",
        "total_cents",
    )
    payments = stream_table(spark, data_dir, "payments").filter(
        col("payment_kind") == "capture"
    )
    captures = _select_entries(
        payments, 0, col("payment_id"), "paid_at", "amount_cents"
    )
    emitted = (
        _with_non_dropping_watermark(checkouts.withColumn("lane", lit(0)), wait)
        .union(
            _with_non_dropping_watermark(
                captures.mapInArrow(
                    _deduplicate_and_assign_lanes,
                    f"{captures.schema.toDDL()}, lane bigint",
                ),
                wait,
            )
        )
        .withColumn(
            "first_id", col("checkout_id") - pmod("checkout_id", lit(ids_per_state))
        )
        .groupBy("first_id", "lane")
        .applyInPandasWithState(
            partial(_update_checkout_state, patience),
            ", ".join(f"`{name}` bigint" for name in _OUTPUT_COLUMNS),
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("table", get(lit(list(OUTPUT_TABLES)), col("table").cast("int")))
    )
    run_streams(
        folder,
        entries=write_parquet_stream(emitted, f"{folder}/entries").partitionBy("table"),
    )
    return _get_current_alerts(spark, folder, patience)


def read_emitted_entries(spark: SparkSession, store: str, *tables: str) -> DataFrame:
    """Read entries from the given ``OUTPUT_TABLES``. A checkout's ``captured_cents`` is as of its evaluation."""
    schema = ", ".join(
        f"`{name}` {'string' if name == 'table' else 'bigint'}"
        for name in _OUTPUT_COLUMNS
    )
    return (
        spark.read.schema(schema)
        .parquet(f"{store}/entries")
        .filter(col("table").isin(*tables))
        .drop("table")
    )


def read_pending_entries(spark: SparkSession, store: str) -> DataFrame:
    """Read the entries that are buffered in the state store until their deadline."""
    if not HadoopFileSystem(spark, store).exists("progress/entries/state"):
        return (
            read_emitted_entries(spark, store, *OUTPUT_TABLES)
            .drop("captured_cents")
            .limit(0)
        )
    state = (
        spark.read.format("statestore")
        .load(f"{store}/progress/entries")
        .select("value.groupState.*")
    )
    return state.select(inline(arrays_zip(*_Entries._fields)))


def _select_entries(
    df: DataFrame, is_checkout: int, payment_id: Column, time: str, cents: str
) -> DataFrame:
    values = (
        col("checkout_id"),
        lit(is_checkout),
        payment_id,
        to_micros(col(time)),
        zeroifnull(cents),
    )
    columns = (
        value.cast("bigint").alias(name)
        for name, value in zip(_Entries._fields, values)
    )
    return df.filter(isnotnull("checkout_id")).select(*columns)


def _with_non_dropping_watermark(entries: DataFrame, wait: timedelta) -> DataFrame:
    """Add an event-time watermark that doesn't drop late entries.

    Spark drops rows behind the watermark before a stateful function with timeouts sees them. To avoid this, each entry
    is duplicated. Only the copy carries the event time, and it is filtered out after advancing the watermark.
    """
    duplicated = entries.withColumn(
        "clock", explode(array(timestamp_micros("micros"), lit(None)))
    )
    return duplicated.withWatermark("clock", format_duration(wait)).filter(
        isnull("clock")
    )


def _deduplicate_and_assign_lanes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle, and salt the captures of hot checkouts across overflow lanes."""
    for batch in batches:
        distinct = (
            pa.Table.from_batches([batch])
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        _, inverse, n_captures = np.unique(
            distinct["checkout_id"].to_numpy(), return_inverse=True, return_counts=True
        )
        overflow_lanes = (
            1
            + pd.util.hash_array(distinct["payment_id"].to_numpy()).view(np.int64)
            % _OVERFLOW_LANES
        )
        lanes = np.where(n_captures[inverse] > MAX_CAPTURES, overflow_lanes, 0)
        yield from distinct.append_column("lane", pa.array(lanes)).to_batches()


def _update_checkout_state(
    patience: int,
    key: tuple[int, int],
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Evaluate and emit checkouts whose deadline is behind the watermark, then merge new entries into the state."""
    watermark = state.getCurrentWatermarkMs()
    is_overflow_lane = key[1] > 0
    pending = _Entries(
        *np.array(
            state.get if state.exists else [[] for _ in _Entries._fields], np.int64
        )
    )

    if state.exists:
        expired, pending = pending.split(
            pending.deadlines(patience) // 1000 < watermark
        )
        yield from _evaluate_checkouts(expired, patience)
    if not state.hasTimedOut:
        for pdf in arrivals:
            pending = pending.merged(pdf)
            is_overflow = is_overflow_lane | (pending.places() >= MAX_CAPTURES)
            overflow, pending = pending.split(is_overflow & (pending.is_checkout == 0))
            yield from _to_output_frames(overflow, _SET_ASIDE)
        late, pending = pending.split(pending.deadlines(patience) // 1000 < watermark)
        yield from _to_output_frames(late, _SET_ASIDE)
    if len(pending.checkout_id):
        state.update(tuple(column.tolist() for column in pending))
        state.setTimeoutTimestamp(
            max(int(pending.deadlines(patience).min()) // 1000, 1)
        )
    else:
        state.remove()


def _evaluate_checkouts(entries: _Entries, patience: int) -> list[pd.DataFrame]:
    last_indices = entries.lasts()
    is_counted = (entries.is_checkout[last_indices] == 1) & (
        entries.micros <= entries.deadlines(patience)
    )
    is_evaluated = (entries.is_checkout == 1) & (
        last_indices == np.arange(len(last_indices))
    )
    is_counted_capture = is_counted & ~is_evaluated
    # Sum as Python integers so that an overflow raises instead of wrapping around.
    captured = np.zeros(len(last_indices), object)
    np.add.at(
        captured,
        last_indices[is_counted_capture],
        entries.cents[is_counted_capture].astype(object),
    )
    captured = captured.astype(np.int64)
    is_alert = is_evaluated & (entries.cents > np.maximum(captured, 0))
    tables = np.select(
        [is_alert, is_evaluated | is_counted_capture], [_ALERT, _SETTLED], _SET_ASIDE
    )
    return _to_output_frames(entries, tables, captured)


def _to_output_frames(
    entries: _Entries, table: np.ndarray | int, captured: np.ndarray | int = 0
) -> list[pd.DataFrame]:
    if not len(entries.checkout_id):
        return []
    return [
        pd.DataFrame(
            np.column_stack(np.broadcast_arrays(*entries, table, captured)),
            columns=_OUTPUT_COLUMNS,
        )
    ]


def _get_current_alerts(spark: SparkSession, store: str, patience: int) -> DataFrame:
    """Return the current alerts, re-evaluating any checkout that has pending or ``set_aside`` entries."""
    uncounted = (
        read_emitted_entries(spark, store, "set_aside")
        .drop("captured_cents")
        .union(read_pending_entries(spark, store))
    )
    # Materialize a snapshot, because the next run modifies the state store.
    uncounted = materialize(uncounted.distinct(), "uncounted-entries")
    affected_ids = uncounted.select("checkout_id").distinct()
    counted = read_emitted_entries(spark, store, "alerts", "settled").join(
        affected_ids, "checkout_id", "left_semi"
    )
    entries = counted.drop("captured_cents").union(uncounted).distinct()

    due_columns = (
        (col("micros") + patience).alias("deadline"),
        col("cents").alias("due_cents"),
    )
    checkouts = entries.filter(col("is_checkout") == 1).select(
        "checkout_id", *due_columns
    )
    paid_cents = col("cents") * (1 - col("is_checkout"))
    is_late = col("micros") > col("deadline")
    reevaluated = (
        lookup_join(entries, checkouts, ["checkout_id"], row_key=["payment_id"])
        .groupBy(*checkouts.columns)
        .agg(
            F.sum(when(is_late, 0).otherwise(paid_cents)).alias("captured_cents"),
            count_if(is_late).alias("n_late"),
            F.sum(when(is_late, paid_cents).otherwise(0)).alias("late_cents"),
        )
        .filter(col("due_cents") > greatest("captured_cents", lit(0)))
    )
    unchanged = read_emitted_entries(spark, store, "alerts").join(
        affected_ids, "checkout_id", "left_anti"
    )
    alerts = reevaluated.union(
        unchanged.select("checkout_id", *due_columns, "captured_cents", lit(0), lit(0))
    )
    return alerts.withColumn("deadline", from_micros(col("deadline")))
