"""Parsing and validation of CSV snapshot files from external servicers.

Spark's CSV reader is too permissive for ledger input (thousands separators, stray quotes) and fails
the whole job on one invalid header. Files are therefore read as text lines and parsed against the
snapshot schema with built-in expressions. Files of any size remain splittable.

A file may also be a directory `parts_of=<label>.d` of part files, concatenated in name order. Its
name defaults to the label, unless the loading job's `file_names` table maps it to another name.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from loanflow.functions.amounts import total
from loanflow.operators.frames import (
    derive_columns,
    derive_without_pushdown,
    null_safe_join,
    project_columns,
    split_generated_code,
    summarize,
    observe_metrics,
)
from loanflow.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE, SNAPSHOT_SCHEMA, Schema
from loanflow.session import configured, temporary_conf_defaults
from loanflow.sources.folders import exists
from loanflow.sources.tables import (
    NULL_TOKEN,
    create_empty_df,
    read_table,
    store,
    write_lines,
)
from loanflow.sources.workspace import materialize_lookup, broadcast_if_small

FILE_NAME_SCHEMA: Schema = {"label": "string", "given_name": "string"}
LOADED_LINE_SCHEMA: Schema = {"file_name": "string", **SNAPSHOT_SCHEMA}
REJECTED_LINE_SCHEMA: Schema = {
    "file_name": "string",
    "line_text": "string",
    "reason": "string",
}
PARSED_LINE_SCHEMA: Schema = {
    **LOADED_LINE_SCHEMA,
    **REJECTED_LINE_SCHEMA,
    "outcome": "string",
}
FILE_LOG_SCHEMA: Schema = {
    "file_name": "string",
    "header_ok": "boolean",
    "total_lines": "bigint",
    "loaded_lines": "bigint",
    "rejected_lines": "bigint",
    "skipped_lines": "bigint",
    "gca_total": MONEY_TOTAL_TYPE,
}

# Accepted CSV syntax. A field either has no quotes or is fully quoted with inner quotes doubled.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
HEADER_PATTERN = ",".join(f'(?:{name}|"{name}")' for name in SNAPSHOT_SCHEMA)
INTEGER_PATTERN = r"[+-]?[0-9]++"
AMOUNT_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE]{INTEGER_PATTERN})?"

# The partition size and open cost exceed any file size, so Spark neither splits nor combines files.
ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": str(2**40),
    "spark.sql.files.openCostInBytes": str(2**40),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
# Reading a file of this size costs less than starting a task for it.
SMALL_FILE_BYTES = 512 << 10

_INDEXED_COLUMNS = tuple(enumerate(SNAPSHOT_SCHEMA.items()))


def small_file_packing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily configure Spark to list or read hundreds of small files per task."""
    listing_tasks = 2 * spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.files.openCostInBytes": str(SMALL_FILE_BYTES // 8),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
    }
    return temporary_conf_defaults(spark, defaults)


def restore_archived_files(
    lines: DataFrame, folder: str, job_dir: str, partition_by: Sequence[str] = ()
) -> None:
    """Restore archived lines (`file_name`, `line_no`, `line_text`) as files in a directory.

    Each file is written as ordered part files, so a large file does not bottleneck on one task. It is
    labelled with a hash of its name, since not every name is valid on every file system. The original
    names are saved to `job_dir`, the output directory of the job that will load the files.
    """
    labelled = derive_columns(
        lines, label="sha2(file_name, 256)", given_name="file_name"
    )
    file_names = summarize(labelled, list(FILE_NAME_SCHEMA), first_line="min(line_no)")
    first_lines = broadcast_if_small(
        store(file_names, f"{job_dir}/file_names").drop("given_name")
    )
    partition_cols = [*partition_by, "parts_of"]
    output_df = derive_columns(
        labelled.join(first_lines, "label"), parts_of="concat(label, '.d')"
    )
    # Spark's reader strips a byte-order mark (BOM) from the start of every part file, so prepend
    # an extra one to parts that start mid-file.
    starts_later_part = (
        f"monotonically_increasing_id() % {2**33} = 0 AND line_no > first_line"
    )
    text = rf"if({starts_later_part}, concat('\ufeff', line_text), line_text)"
    write_lines(
        project_columns(
            output_df.orderBy(*partition_cols, "line_no"), *partition_cols, text=text
        ),
        folder,
        partition_cols,
    )


def read_lines(reader: DataFrameReader, paths: str | list[str]) -> DataFrame:
    """Read lines from all files under a directory, or from a list of exact file paths."""
    reader = reader.option("__globPaths__", isinstance(paths, str))
    return project_columns(
        reader.text(paths, lineSep="\n", recursiveFileLookup=True),
        path="_metadata.file_path",
        file_size="_metadata.file_size",
        starts_file="_metadata.file_block_start = 0",
        line_text="value",
    )


def parse_lines(lines: DataFrame, job_dir: str | None = None) -> DataFrame:
    """Parse lines from `read_lines` and set `outcome` to 'loaded', 'skipped' or 'rejected'.

    Loaded lines have typed snapshot columns; rejected lines have their raw text and a `reason`.
    Empty lines and headers are skipped. A file that does not start with the expected header is
    rejected entirely, since its column order is unknown.
    """
    file_metadata = _get_file_metadata(
        lines, _read_original_file_names(lines.sparkSession, job_dir)
    )
    lines = null_safe_join(lines, materialize_lookup(file_metadata), ["path"], "left")
    record = _strip_trailing_cr(_strip_bom("line_text"))
    lines = derive_without_pushdown(
        lines, record=record, fields=_split_fields("record")
    )
    lines = derive_columns(
        lines,
        **{
            name: _cast_field(index, dtype) for index, (name, dtype) in _INDEXED_COLUMNS
        },
    )
    invalid_value_cases = " ".join(
        f"WHEN {name} IS NULL AND fields[{index}] NOT IN ('', '{NULL_TOKEN}') THEN 'bad_{name}'"
        for index, (name, dtype) in _INDEXED_COLUMNS
        if dtype != "string"
    )
    lines = derive_columns(
        split_generated_code(lines),
        reason=f"""
            CASE
                WHEN NOT header_ok THEN 'bad_header'
                WHEN record = '' OR cust IS NULL AND {_full_match_expr("record", HEADER_PATTERN)} THEN 'no_data'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN size(fields) <> {len(SNAPSHOT_SCHEMA)} THEN 'field_count'
                {invalid_value_cases}
            END""",
    )
    lines = derive_columns(
        lines,
        outcome="if(reason IS NULL, 'loaded', if(reason = 'no_data', 'skipped', 'rejected'))",
        line_text="if(reason IS NULL, NULL, line_text)",
    )
    return project_columns(lines, *PARSED_LINE_SCHEMA)


def filter_loaded_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return successfully parsed snapshots with their source file names."""
    return project_columns(
        parsed_lines.filter("outcome = 'loaded'"), *LOADED_LINE_SCHEMA
    )


def filter_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return rejected lines with their file name, raw text and rejection reason."""
    return project_columns(
        parsed_lines.filter("outcome = 'rejected'"), *REJECTED_LINE_SCHEMA
    )


def build_file_log(parsed_lines: DataFrame) -> DataFrame:
    """Summarize each file with line counts by outcome and a control total of the loaded `gca`."""
    return summarize(
        parsed_lines,
        ["file_name"],
        header_ok="count_if(reason = 'bad_header') = 0",
        total_lines="count(*)",
        loaded_lines="count_if(outcome = 'loaded')",
        rejected_lines="count_if(outcome = 'rejected')",
        skipped_lines="count_if(outcome = 'skipped')",
        gca_total=total("gca", where="outcome = 'loaded'"),
    )


def _read_original_file_names(spark: SparkSession, job_dir: str | None) -> DataFrame:
    if job_dir and exists(spark, f"{job_dir}/file_names"):
        return read_table(spark, f"{job_dir}/file_names", FILE_NAME_SCHEMA)
    return create_empty_df(spark, FILE_NAME_SCHEMA)


def _get_file_metadata(lines: DataFrame, file_names: DataFrame) -> DataFrame:
    """Return the logical file name for each `path` and whether that file has a valid header."""
    small_files, large_files = (
        lines.filter(f"file_size {op} {SMALL_FILE_BYTES}") for op in ("<=", ">")
    )
    paths = derive_columns(
        _scan_headers(small_files).union(_probe_headers(large_files)),
        file=r"regexp_replace(path, r'(/parts_of=[^/]*\.d)/[^/]*$', '$1')",
    )
    # Paths are URIs, where a plus sign is literal and must not be decoded as a space.
    basename = "url_decode(replace(substring_index(file, '/', -1), '+', '%2B'))"
    label = rf"if(file = path, {basename}, regexp_extract({basename}, r'^parts_of=(.*)\.d$'))"
    return project_columns(
        derive_columns(paths, label=label).join(file_names, "label", "left"),
        "path",
        file_name="coalesce(given_name, label)",
        header_ok="first(headed) OVER (PARTITION BY file ORDER BY length(path), path)",
    )


def _scan_headers(lines: DataFrame) -> DataFrame:
    """Validate the header of each `path` with a full scan, so one task can process many files."""
    numbered_lines = project_columns(
        lines.filter("starts_file"),
        "path",
        at="monotonically_increasing_id()",
        fits=_is_header_expr(),
    )
    return summarize(numbered_lines, ["path"], headed="min_by(fits, at)")


def _probe_headers(lines: DataFrame) -> DataFrame:
    """Validate the header of each `path` by reading a single buffer, regardless of file size.

    Each file gets its own task, and a limit stops every task after its first line. Those lines are
    observed upstream of the limit, which would return only one of them. The driver receives one
    flag per path in its own file listing.
    """
    spark = lines.sparkSession
    header_check = f"struct(path, {_is_header_expr()} AS headed)"
    is_first_line = f"monotonically_increasing_id() % {2**33} = 0 AND starts_file"
    checks_df = project_columns(
        lines, opening=f"if({is_first_line}, {header_check}, NULL)"
    )
    observed_df, observation = observe_metrics(
        checks_df, files="to_json(collect_set(opening))"
    )
    # Adaptive query execution would prune an empty stage along with its observation.
    with configured(
        spark, ONE_TASK_PER_FILE_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        observed_df.limit(1).write.format("noop").mode("append").save()
    header_flags = from_json(
        lit(observation.get["files"]), "array<struct<path: string, headed: boolean>>"
    )
    return spark.range(1, numPartitions=1).select(inline(header_flags))


def _is_header_expr() -> str:
    """Build a predicate matching the header. Spark's reader has already stripped any leading BOM."""
    return _full_match_expr(_strip_trailing_cr("line_text"), HEADER_PATTERN)


def _full_match_expr(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"


def _strip_bom(expr: str) -> str:
    return rf"if(startswith({expr}, '\ufeff'), substr({expr}, 2), {expr})"


def _strip_trailing_cr(expr: str) -> str:
    return rf"if(endswith({expr}, '\r'), left({expr}, length({expr}) - 1), {expr})"


def _split_fields(record: str) -> str:
    """Build SQL that splits a record into unquoted fields, or yields null for malformed quoting."""
    return f"""
        CASE
            WHEN NOT contains({record}, '"') THEN split({record}, ',')
            WHEN {_full_match_expr(record, RECORD_PATTERN)} THEN transform(
                regexp_extract_all(concat({record}, ','), r'({FIELD_PATTERN}),'),
                f -> if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)
            )
        END"""


def _cast_field(index: int, dtype: str) -> str:
    """Build SQL that casts the field at `index` to `dtype`, or yields null if missing or invalid."""
    field = f"get(fields, {index})"
    if dtype == "string":
        return f"nullif({field}, '{NULL_TOKEN}')"
    cast_expr = f"try_cast({field} AS {dtype})"
    if dtype != MONEY_TYPE:
        return f"if({_full_match_expr(field, INTEGER_PATTERN)}, {cast_expr}, NULL)"
    # A decimal cast would expand every digit of an amount like 1e-999999999 before rounding it.
    return f"if({_full_match_expr(field, AMOUNT_PATTERN)}, if(abs(double({field})) < 1e-3, 0, {cast_expr}), NULL)"
