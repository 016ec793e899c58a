"""Upserts from a source extract into a target table. Rows missing from the source are never deleted."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, isnull, struct

from martwright.operators.buckets import anti_join_by_key
from martwright.operators.constraints import validate_grain
from martwright.operators.keys import (
    collect_bucket_sizes,
    dense_key,
    max_surrogate_key,
    rank_in_buckets,
)
from martwright.operators.sets import union_all
from martwright.schema.layout import TableSpec
from martwright.sources.scratch import materialize_with_metrics

VALIDITY_COLUMNS = ("end_date", "is_current")


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge. The caller is responsible for writing it.

    `sent` holds every source row with its post-merge values and its `action`: 'inserted',
    'updated' or 'unchanged'; `nulls` counts their nulls per column. `inserted` holds the new rows
    with their surrogate keys.
    """

    layout: TableSpec
    before: DataFrame
    sent: DataFrame
    inserted: DataFrame
    inserts: int
    updates: int
    nulls: Mapping[str, int]

    @property
    def after(self) -> DataFrame:
        """The full target table after the merge."""
        updated = self.sent.filter("action = 'updated'").drop("action")
        unchanged = anti_join_by_key(self.before, updated, self.layout.key)
        return union_all([unchanged, updated, self.inserted]).select(
            self.layout.columns
        )

    @property
    def changes(self) -> DataFrame:
        """The inserted and updated rows with their `action`, excluding the surrogate key."""
        output_columns = [
            column for column in self.sent.columns if column != self.layout.surrogate
        ]
        return self.sent.filter("action != 'unchanged'").select(output_columns)

    def report(self, target: DataFrame) -> DataFrame:
        """Label each post-merge row with its `action`, using 'kept' for rows not in the source.

        For tables with a surrogate key, also include the pre-merge key as `key_before`.
        """
        key = list(self.layout.key)
        surrogate = self.layout.surrogate
        columns = self.layout.columns
        if surrogate:
            previous_keys = self.before.select(*key, col(surrogate).alias("key_before"))
            target = target.join(previous_keys, key, "left")
            columns.insert(columns.index(surrogate) + 1, "key_before")
        with_actions = target.join(self.sent.select(*key, "action"), key, "left")
        return with_actions.select(*columns, "action").fillna({"action": "kept"})


def merge(
    target: DataFrame,
    source: DataFrame,
    layout: TableSpec,
    mutable: Sequence[str] | Mapping[str, str],
) -> MergeResult:
    """Upsert `source` into `target`, updating only the `mutable` columns of matched rows.

    `mutable` may map each column to a SQL update condition on the source row and `_stored`, the
    matching target row. Source nulls overwrite existing values. Existing rows keep their surrogate
    keys, and new keys continue from the current maximum. Duplicate source keys or missing required
    values raise `ConstraintError` and are never resolved automatically.
    """
    if not isinstance(mutable, Mapping):
        mutable = dict.fromkeys(mutable, "true")
    is_new = expr("action = 'inserted'")
    attributes = [column for column in layout.columns if column != layout.surrogate]
    ranked, metrics = materialize_with_metrics(
        rank_in_buckets(
            _classify_changes(target, source, layout, mutable), layout.key, is_new
        ),
        inserts=count_if(is_new),
        updates=expr("count_if(action = 'updated')"),
        repeats=count_if("repeats_key"),
        nulls=array(*(count_if(isnull(column)) for column in attributes)),
        sizes=collect_bucket_sizes(),
    )
    null_counts = dict(zip(attributes, metrics["nulls"], strict=True))
    required = [column for column in layout.required if column in null_counts]
    if metrics["repeats"] or any(null_counts[column] for column in required):
        validate_grain(ranked, layout.key, required)

    inserted = ranked.filter(is_new)
    if layout.surrogate and metrics["inserts"]:
        new_key = max_surrogate_key(target, layout.surrogate) + dense_key(
            metrics["sizes"]
        )
        inserted = inserted.withColumn(layout.surrogate, new_key)
    classified = ranked.select(*layout.columns, "action")
    inserted = inserted.select(layout.columns)
    return MergeResult(
        layout,
        target,
        classified,
        inserted,
        metrics["inserts"],
        metrics["updates"],
        null_counts,
    )


def insert_if_new(
    target: DataFrame, source: DataFrame, layout: TableSpec
) -> MergeResult:
    """Insert rows with new keys, leaving existing rows unchanged."""
    return merge(target, source, layout, mutable=())


def scd1_merge(target: DataFrame, source: DataFrame, layout: TableSpec) -> MergeResult:
    """Apply an SCD Type 1 merge: overwrite every attribute, keeping no history."""
    return accumulating_snapshot_merge(target, source, layout, fixed=())


def scd2_merge(
    target: DataFrame, versions: DataFrame, layout: TableSpec
) -> MergeResult:
    """Apply an SCD Type 2 merge: insert new versions and update only the validity of existing ones."""
    return merge(target, versions, layout, VALIDITY_COLUMNS)


def accumulating_snapshot_merge(
    target: DataFrame, source: DataFrame, layout: TableSpec, fixed: Sequence[str]
) -> MergeResult:
    """Upsert an accumulating snapshot, preserving the initial values of the `fixed` columns."""
    immutable = {*layout.key, layout.surrogate, *fixed}
    return merge(
        target,
        source,
        layout,
        [name for name in layout.columns if name not in immutable],
    )


def _classify_changes(
    target: DataFrame, source: DataFrame, layout: TableSpec, mutable: Mapping[str, str]
) -> DataFrame:
    """Return each source row's post-merge values and `action`. New rows have no surrogate key yet."""

    def build_merge_expr(column: str) -> str:
        if column == layout.surrogate:
            return f"_stored.{column}"
        if column in layout.key:
            return column
        use_source = f"_stored IS NULL OR ({mutable.get(column, 'false')})"
        return f"IF({use_source}, {column}, _stored.{column}) AS {column}"

    equality_checks = [
        f"IF({condition}, {column} <=> _stored.{column}, true)"
        for column, condition in mutable.items()
    ]
    is_unchanged = " AND ".join(equality_checks) or "true"
    action = (
        f"IF(_stored IS NULL, 'inserted', IF({is_unchanged}, 'unchanged', 'updated'))"
    )
    target_structs = target.select(*layout.key, struct(layout.columns).alias("_stored"))
    joined = source.join(target_structs, list(layout.key), "left")
    return joined.selectExpr(
        *map(build_merge_expr, layout.columns), f"{action} AS action"
    )
