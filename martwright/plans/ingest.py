"""Load CSV records into typed tables and quarantine the records that fail validation."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, when

from martwright.errors import RejectedRecordsError
from martwright.operators.constraints import find_duplicate_keys, require_no_violations
from martwright.operators.joins import skew_safe_join
from martwright.operators.sets import union_all, union_with_label
from martwright.schema.layout import TableSpec
from martwright.session import run_all
from martwright.sources.csv_dialect import parse_records
from martwright.sources.csv_files import DEFAULT_MANIFEST, Manifest, read_records
from martwright.sources.extracts import Tables
from martwright.sources.layer import Layer
from martwright.sources.scratch import materialize, scratch_step

# In order of precedence: a record gets the first outcome that applies.
OUTCOMES = ("nonconforming", "missing", "duplicate", "orphan", "loaded")


def quarantine_table_name(spec: TableSpec) -> str:
    """Return the name of the table storing the latest load's rejected records and outcomes."""
    return f"{spec.name}_quarantine"


def load_files(
    target: Layer,
    folder: str,
    specs: Sequence[TableSpec],
    manifest: Manifest = DEFAULT_MANIFEST,
    strict: bool = False,
) -> None:
    """Overwrite the given tables with the contents of their CSV files in a delivery folder."""
    load_delivery(target.spark, folder, dict.fromkeys(specs, target), manifest, strict)


def load_delivery(
    spark: SparkSession,
    folder: str,
    targets: Mapping[TableSpec, Layer],
    manifest: Manifest = DEFAULT_MANIFEST,
    strict: bool = False,
) -> None:
    """Overwrite each table and its quarantine in its target layer from a delivery's CSV files.

    Each table is validated against its spec. The flat files declare no constraints, so they only
    have to match the schema. In strict mode, any rejected record fails the whole load before a
    table is written. Nothing is published until all writes complete.
    """
    with scratch_step(spark):
        _load_records(
            read_records(spark, folder, list(targets), manifest), targets, strict
        )


def validate_records(records: DataFrame, spec: TableSpec, parents: Tables) -> DataFrame:
    """Parse one table's records and assign each an `outcome`, keeping the raw text if rejected.

    All records with a duplicate key are rejected, since there is no way to tell which is correct.
    `parents` contains only loaded rows, so the children of a rejected record are orphans.
    """
    df = parse_records(records, spec)
    df = df.withColumn("outcome", when(~col("conforms"), "nonconforming")).drop(
        "conforms"
    )
    if spec.required:
        missing_required = expr(
            " OR ".join(f"{column} IS NULL" for column in spec.required)
        )
        df = _mark_rejected(df, missing_required, "missing")
    if spec.key:
        duplicate_keys = find_duplicate_keys(df.filter("outcome IS NULL"), spec.key)
        df = skew_safe_join(df, duplicate_keys, spec.key)
        df = _mark_rejected(df, isnotnull("row_count"), "duplicate").drop("row_count")
    for fk in spec.foreign_keys:
        parent = parents[fk.parent.name]
        parent_keys = parent.selectExpr(
            f"{fk.parent_column} AS {fk.column}", "true AS has_parent"
        )
        df = df.join(parent_keys, fk.column, "left")
        df = _mark_rejected(df, isnull("has_parent"), "orphan").drop("has_parent")
    df = df.withColumn("record_text", expr("IF(outcome IS NULL, NULL, record_text)"))
    return df.fillna({"outcome": "loaded"})


def summarize_load(layer: Layer, specs: Sequence[TableSpec]) -> DataFrame:
    """Count records in total and by outcome for each stored table and its quarantine."""

    def count_outcomes(spec: TableSpec) -> DataFrame:
        loaded = layer[spec.name].selectExpr("'loaded' AS outcome")
        return loaded.union(
            layer[quarantine_table_name(spec)].select("outcome")
        ).selectExpr(
            "count(*) AS records_read",
            *(f"count_if(outcome = '{outcome}') AS {outcome}" for outcome in OUTCOMES),
        )

    return union_with_label(
        "table_name", {spec.name: count_outcomes(spec) for spec in specs}
    )


def _load_records(
    records: DataFrame, targets: Mapping[TableSpec, Layer], strict: bool
) -> None:
    validated = _validate_in_dependency_order(records, list(targets))
    rejected = {
        spec: _select_rejected_records(df, spec) for spec, df in validated.items()
    }
    if strict:
        violations = union_all(rejected.values()).drop("record_text")
        require_no_violations(
            violations,
            "the delivery has records that cannot be loaded",
            RejectedRecordsError,
        )

    writes = []
    for spec, layer in targets.items():
        writes.append(
            partial(
                layer.draft, spec.name, _select_valid_records(validated[spec], spec)
            )
        )
        writes.append(partial(layer.draft, quarantine_table_name(spec), rejected[spec]))
    for draft in run_all(records.sparkSession, writes):
        draft.publish()


def _validate_in_dependency_order(
    records: DataFrame, specs: Sequence[TableSpec]
) -> dict[TableSpec, DataFrame]:
    validated: dict[TableSpec, DataFrame] = {}

    def validate_table(spec: TableSpec) -> DataFrame:
        parents = [fk.parent for fk in spec.foreign_keys]
        if missing := [parent.name for parent in parents if parent not in validated]:
            raise ValueError(
                f"{spec.name} must be loaded together with {', '.join(missing)}"
            )
        parent_tables = {
            parent.name: _select_valid_records(validated[parent], parent)
            for parent in parents
        }
        df = validate_records(records, spec, parent_tables)
        return materialize(df) if spec.key else df

    for depth in sorted({_dependency_depth(spec) for spec in specs}):
        level_specs = [spec for spec in specs if _dependency_depth(spec) == depth]
        results = run_all(
            records.sparkSession,
            (partial(validate_table, spec) for spec in level_specs),
        )
        validated.update(zip(level_specs, results, strict=True))
    return validated


def _dependency_depth(spec: TableSpec) -> int:
    return max(
        (_dependency_depth(fk.parent) + 1 for fk in spec.foreign_keys), default=0
    )


def _mark_rejected(df: DataFrame, condition: Column, outcome: str) -> DataFrame:
    return df.withColumn("outcome", coalesce("outcome", when(condition, outcome)))


def _select_valid_records(validated: DataFrame, spec: TableSpec) -> DataFrame:
    return validated.filter("outcome = 'loaded'").select(spec.columns)


def _select_rejected_records(validated: DataFrame, spec: TableSpec) -> DataFrame:
    return validated.filter("outcome != 'loaded'").drop(*spec.columns)
