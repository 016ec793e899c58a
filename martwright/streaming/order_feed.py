"""Streaming jobs for the nightly order feed, whose rows may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.text import clean_text
from martwright.operators.ordered import with_next_row, with_running_totals
from martwright.plans.warehouse import Warehouse
from martwright.schema.live import STATUS_EXTRACTS, STATUS_HISTORY
from martwright.schema.star import FACT_ORDER_FULFILLMENT
from martwright.sources.layer import Batch, Layer
from martwright.sources.scratch import materialize
from martwright.streaming.feeds import AVAILABLE_NOW, Trigger, apply_batches
from martwright.streaming.keyed_table import AppendOnlyTable, KeyedTable


def start_fulfillment_stream(
    updates: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge the order feed into the warehouse's milestone snapshot, as the batch load does.

    The merge is idempotent, so micro-batches are safe to replay.
    """

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        warehouse.load_fulfillment(batch_df)

    return apply_batches(
        updates, process_batch, warehouse, FACT_ORDER_FULFILLMENT.name, trigger
    )


def start_status_history_stream(
    updates: DataFrame, layer: Layer, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each order's status intervals from the order feed.

    A late extract can split an interval, so all extracts are retained and each micro-batch
    recomputes the intervals of the affected orders.
    """
    extracts = AppendOnlyTable(layer, STATUS_EXTRACTS)
    history = KeyedTable(layer, STATUS_HISTORY)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        extracts.add(batch_df.distinct(), batch)
        history.add(
            build_status_intervals(materialize(extracts.rows_for(batch_df).distinct())),
            batch,
        )

    status = clean_text("order_status").alias("order_status")
    statuses = updates.select("order_id", "extracted_at", status)
    return apply_batches(statuses, process_batch, layer, STATUS_HISTORY.name, trigger)


def build_status_intervals(extracts: DataFrame) -> DataFrame:
    """Collapse each order's distinct extracts into status intervals, using per-day windows."""
    keys = ["order_id"]
    day = to_date("extracted_at")
    order_by = ["extracted_at"]
    numbered = with_running_totals(
        extracts, keys, order_by, {"n": lit(1)}, slice_by=day
    )
    extract_cols = ["extracted_at", "order_status", "n"]
    # An interval starts at an order's first extract and at every status change.
    starts_expr = f"""array_compact(array(
        IF(n = 1, struct({", ".join(extract_cols)}), NULL),
        IF(next.order_status != order_status, next, NULL)
    ))"""
    starts = with_next_row(numbered, keys, day, order_by, extract_cols).selectExpr(
        "order_id", "n_total", f"inline({starts_expr})"
    )
    return with_next_row(starts, keys, day, order_by, extract_cols).selectExpr(
        "order_id",
        "extracted_at AS valid_from",
        "order_status",
        "next.extracted_at AS valid_to",
        "coalesce(next.n, n_total + 1) - n AS extracts",
    )
