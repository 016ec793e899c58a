"""Parallel parsing of CSV files into records, including quoted fields that span lines.

Spark's `multiLine` option reads a whole file in one task. Instead, files are read as splittable
text, and the few lines with unbalanced quotes are paired up afterwards.

A large file may arrive as a `<name>.parts` folder of parts numbered from 0 and split on line
boundaries. It is read, numbered and reported as the single file `<name>`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    expr,
    first,
    lag,
    last,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from martwright.errors import MissingFilesError
from martwright.functions.columns import literal
from martwright.operators.sets import union_all
from martwright.schema.layout import TEXT, TableSpec
from martwright.schema.source import STAGED_TABLES
from martwright.sources.csv_dialect import (
    FIELD,
    QUOTED_TEXT,
    is_data_record,
    split_fields,
)
from martwright.sources.files import Files, escape_glob
from martwright.sources.scratch import materialize, materialize_with_metrics

# Maps each table to one or more file or folder globs, relative to the delivery folder.
Manifest = Mapping[str, str | Sequence[str]]
DEFAULT_MANIFEST: Manifest = {
    layout.name: f"*{layout.name}*" for layout in STAGED_TABLES
}

# Patterns for lines that can start or end a multiline record.
_OPENING_LINE = rf'^(?:{FIELD},)*+"{QUOTED_TEXT}\z'
_CLOSING_LINE = rf'^{QUOTED_TEXT}"(?:,{FIELD})*+\r?\z'

_PART_PATTERN = r"\.parts/[^/0-9]*([0-9]+)[^/]*(?:/[^/]+)?$"
# `split_start` packs the byte offset into this many low bits, with the part number above them.
_PART_BITS = 42
# Bucket size for the range join between lines and spans.
_LINES_PER_BUCKET = 32

# Maximum length of a value containing a newline, by table and column; None means unlimited.
_FIELD_WIDTHS = {
    layout.name: [
        None if f.declared_type == TEXT else f.width or 0 for f in layout.fields
    ]
    for layout in STAGED_TABLES
}

_FILE = ["target_table", "file_name"]
_SPLIT = [*_FILE, "split_start"]


class OptionalFiles(str):
    """A manifest glob that is allowed to match no files, in which case it adds no records."""


def get_file_globs(manifest: Manifest, table: str) -> Sequence[str]:
    """Return the manifest's glob patterns for a table."""
    return [manifest[table]] if isinstance(manifest[table], str) else manifest[table]


def read_records(
    spark: SparkSession,
    folder: str,
    layouts: Sequence[TableSpec] = STAGED_TABLES,
    manifest: Manifest = DEFAULT_MANIFEST,
) -> DataFrame:
    """Read the data records for the given tables from a delivery folder.

    A glob that matches no file is an error, unless it is `OptionalFiles`: a load would otherwise
    treat a missing file as an empty table.
    """
    files = Files(spark)
    if not files.exists(folder):
        raise FileNotFoundError(f"no delivery folder {folder}")
    line_dfs, missing_globs = [], {}
    for layout in layouts:
        paths = set()
        for glob in get_file_globs(manifest, layout.name):
            matches = files.matches(f"{folder}/{glob}")
            paths.update(map(escape_glob, matches))
            if not isinstance(glob, OptionalFiles) and not any(
                map(files.has_file, matches)
            ):
                missing_globs.setdefault(layout.name, []).append(glob)
        line_dfs.append(read_lines(spark.read, sorted(paths), layout.name))
    if missing_globs:
        raise MissingFilesError(folder, missing_globs)
    return lines_to_records(union_all(line_dfs))


def read_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], table: str
) -> DataFrame:
    """Read a table's files as lines, each tagged with its source file and input split."""
    path = "_metadata.file_path"
    is_multipart = f"contains({path}, '.parts/')"
    part_no = f"IF({is_multipart}, bigint('0' || regexp_extract({path}, r'{_PART_PATTERN}')), 0)"
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
        f"'{table}' AS target_table",
        f"IF({is_multipart}, regexp_replace({path}, r'{_PART_PATTERN}', ''), {path}) AS file_name",
        f"shiftleft({part_no}, {_PART_BITS}) + _metadata.file_block_start AS split_start",
        "value AS record_text",
    )


def lines_to_records(lines: DataFrame) -> DataFrame:
    """Convert lines, which must still be in read order, to data records with a `line_no`.

    The lines are materialized once. Only tables that may contain multiline records are shuffled
    and materialized a second time.
    """
    text = col("record_text")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    helper_cols = {
        "read_order": monotonically_increasing_id(),
        "odd": quote_count % 2 == 1,
    }
    lines, metrics = materialize_with_metrics(
        lines.withColumns(helper_cols),
        spanning=collect_set(when(col("odd"), col("target_table"))),
    )
    lines = _number_lines(lines)
    records = lines.select(*_FILE, "line_no", "record_text")
    if metrics["spanning"]:
        may_span = col("target_table").isin(metrics["spanning"])
        spans = materialize(_find_quoted_spans(lines.filter("odd")))
        merged = _merge_multiline_records(
            materialize(_with_span(records.filter(may_span), spans))
        )
        # Filtering both sides lets Spark prune one union branch when querying a single table.
        records = records.filter(~may_span).unionByName(merged.filter(may_span))
    return records.filter(is_data_record("line_no")).withColumn(
        "fields", split_fields(text)
    )


def _number_lines(lines: DataFrame) -> DataFrame:
    """Add `line_no`. Only one row per split is shuffled, not the lines."""
    splits = lines.groupBy(_SPLIT).agg(
        count("*").alias("size"), F.max("read_order").alias("end")
    )
    file_window = Window.partitionBy(_FILE).orderBy("split_start")
    # Parts read without part 0 have no header, so their numbering starts at line 2.
    is_continuation = first("split_start").over(file_window) >= 1 << _PART_BITS
    last_line = F.sum("size").over(file_window) + is_continuation.cast("int")
    offsets = materialize(
        splits.select(*_SPLIT, (last_line - col("end")).alias("shift"))
    )
    return lines.join(offsets, _SPLIT).withColumn("line_no", expr("read_order + shift"))


def _find_quoted_spans(unbalanced_lines: DataFrame) -> DataFrame:
    """Return the first and last line number of each multiline record.

    Only an unbalanced line (one with an odd number of quotes) enters or leaves a quoted field. If
    it parses as both an opening and a closing line, it toggles the quote state. Otherwise it resets
    the state regardless of earlier lines, so one stray quote cannot corrupt the rest of the file.
    The text after the n-th unbalanced line is therefore quoted if `n + phase` is odd, where `phase`
    comes from the last reset. This is computed per split, then propagated across a file's splits.
    """
    split_window = Window.partitionBy(_SPLIT).orderBy("line_no")
    preceding_lines = split_window.rowsBetween(Window.unboundedPreceding, -1)
    transitions = (
        unbalanced_lines.select(
            *_SPLIT,
            "line_no",
            col("record_text").rlike(_OPENING_LINE).alias("opens"),
            col("record_text").rlike(_CLOSING_LINE).alias("closes"),
        )
        .withColumn("n", row_number().over(split_window))
        .withColumn("settles", expr("IF(opens AND closes, NULL, int(opens) - n)"))
    )
    return (
        transitions.withColumn("phase", last("settles", True).over(preceding_lines))
        .withColumn("previous_mark", lag("line_no").over(split_window))
        .join(_get_split_start_states(transitions), _SPLIT)
        .filter("closes AND pmod(n - 1 + coalesce(phase, carried_phase), 2) = 1")
        .selectExpr(
            *_FILE, "coalesce(previous_mark, carried_mark) AS first", "line_no AS last"
        )
    )


def _get_split_start_states(transitions: DataFrame) -> DataFrame:
    """Return the phase and last unbalanced line that each split inherits from preceding splits."""
    file_window = Window.partitionBy(_FILE).orderBy("split_start")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        transitions.groupBy(_SPLIT)
        .agg(
            F.max("n").alias("marks"),
            F.max("line_no").alias("last_mark"),
            expr("max_by(settles, n) FILTER (WHERE settles IS NOT NULL) AS settles"),
        )
        .withColumn("before", zeroifnull(F.sum("marks").over(preceding_splits)))
        .withColumn(
            "phase", last(expr("settles - before"), True).over(preceding_splits)
        )
        .select(
            *_SPLIT,
            expr("zeroifnull(phase) + before AS carried_phase"),
            F.max("last_mark").over(preceding_splits).alias("carried_mark"),
        )
    )


def _with_span(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the `first` and `last` line numbers of the span containing each line, if any."""
    bucket_expr = f"explode(sequence(first DIV {_LINES_PER_BUCKET}, last DIV {_LINES_PER_BUCKET}))"
    buckets = spans.selectExpr("*", bucket_expr).toDF(
        "table", "file", "first", "last", "stretch"
    )
    in_span = f"""table = target_table AND file = file_name AND line_no BETWEEN first AND last
                  AND stretch = line_no DIV {_LINES_PER_BUCKET}"""
    return lines.join(buckets, expr(in_span), "left").select(
        *lines.columns, "first", "last"
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each valid span into one record, leaving other lines unchanged."""
    span_key = [*_FILE, "first"]
    columns = [*_FILE, "line_no", "record_text"]
    span_lines = lines.filter("first IS NOT NULL")
    false_spans = materialize(_find_false_spans(span_lines))
    sorted_lines = sort_array(collect_list(struct("line_no", "record_text")))
    merged = (
        span_lines.join(false_spans, span_key, "left_anti")
        .groupBy(span_key)
        .agg(array_join(sorted_lines["record_text"], "\n"))
    )
    unmerged = span_lines.join(false_spans, span_key, "left_semi").select(columns)
    return (
        lines.filter("first IS NULL")
        .select(columns)
        .union(materialize(unmerged.union(merged)))
    )


def _find_false_spans(lines: DataFrame) -> DataFrame:
    """Find spans caused by two stray quotes, using aggregates instead of concatenating text.

    A span is a false positive if it cannot form a valid record and has inner lines that are
    complete records. It cannot form one if it violates the CSV dialect, has the wrong field count,
    or its multiline field is too long: newlines are only valid in text, within the column's width.
    """
    text = col("record_text")
    line_no = col("line_no")
    widths = literal(_FIELD_WIDTHS, "map<string, array<int>>")[col("target_table")]
    is_inner = (line_no > col("first")) & (line_no < col("last"))
    quote = lit('"')
    # Count delimiters, as an inner line may close one field and open another; -1 if malformed.
    delimiters = coalesce(
        array_size(split_fields(concat(quote, text, quote))) - 1, lit(-1)
    )
    parsed_lines = lines.withColumns(
        {
            "head": when(line_no == col("first"), split_fields(concat(text, quote))),
            "tail": when(line_no == col("last"), split_fields(concat(quote, text))),
            "crossed": when(is_inner, delimiters),
            "is_record": is_inner
            & (array_size(split_fields(text)) == array_size(widths)),
        }
    )
    field_fragment = coalesce(
        element_at("head", -1), element_at("tail", 1), replace(text, lit('""'), quote)
    )
    span_stats = parsed_lines.groupBy(*_FILE, "first").agg(
        F.max(array_size("head")).alias("open_field"),
        F.sum("crossed").alias("crossed"),
        F.max(array_size("tail") - 1).alias("later_fields"),
        bool_or(col("crossed") < 0).alias("is_malformed"),
        (F.sum(length(field_fragment) + 1) - 1).alias("field_length"),
        bool_or("is_record").alias("holds_records"),
    )
    is_false_span = """holds_records AND (
        is_malformed OR open_field + crossed + later_fields != size(room)
        OR (crossed = 0 AND field_length > try_element_at(room, open_field))
    )"""
    return (
        span_stats.withColumn("room", widths)
        .filter(is_false_span)
        .select(*_FILE, "first")
    )
