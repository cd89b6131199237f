"""Read and write Parquet and CSV tables with explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from loanflow.operators.frames import derive_columns, summarize
from loanflow.schemas import SOURCE_SCHEMAS, Schema, enforce_schema, to_ddl
from loanflow.sources.folders import claim, exists

NULL_TOKEN = "NA"
CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_TOKEN,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Plain CSV takes ten times the space of Parquet, so compress outputs too large for a spreadsheet.
MAX_PLAIN_CSV_ROWS = 1_000_000
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


class IncompleteTableError(ValueError):
    """Raised when a table directory contains an incomplete write."""


def source_path(book_dir: str, table: str) -> str:
    """Return the path of a source table in a loan book directory."""
    return f"{book_dir}/{table}.parquet"


def read_source(spark: SparkSession, book_dir: str, table: str) -> DataFrame:
    """Read a source table, raising `SchemaMismatchError` if it does not match its declared schema."""
    return enforce_schema(
        spark.read.parquet(source_path(book_dir, table)), SOURCE_SCHEMAS[table], table
    )


def create_empty_df(spark: SparkSession, layout: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in layout.items()]
    return spark.range(0).selectExpr(*columns).filter("false")


def read_table(spark: SparkSession, path: str, layout: Schema) -> DataFrame:
    """Read a Parquet table written by this library, even if it is empty."""
    return spark.read.schema(to_ddl(layout)).parquet(path).selectExpr(*layout)


def write_table(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table in overwrite mode. Fail on an existing path not owned by this library."""
    _replacing(frame).partitionBy(*partition_by).parquet(
        claim(frame.sparkSession, path)
    )


def store(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a Parquet table and read it back to avoid recomputation downstream."""
    write_table(frame, path, partition_by)
    stored = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored.select(*frame.columns) if partition_by else stored


def read_csv(spark: SparkSession, path: str, layout: Schema, **options) -> DataFrame:
    """Read CSV files with headers and NA for null, failing on a wrong header or malformed line."""
    reader = spark.read.schema(to_ddl(layout)).options(**CSV_OPTIONS, **options)
    return reader.csv(path, enforceSchema=False, mode="FAILFAST").selectExpr(*layout)


def read_parquet_or_csv(spark: SparkSession, path: str, layout: Schema) -> DataFrame:
    """Read Parquet or CSV with headers, raising `SchemaMismatchError` unless it matches `layout`.

    Raises `IncompleteTableError` if a directory with no data files, or with a writer's temporary
    files, has no `_SUCCESS` marker.
    """
    sample_file = (
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        .select("path")
        .first()
    )
    maybe_incomplete = not sample_file or exists(spark, f"{path}/_temporary")
    if maybe_incomplete and not exists(spark, f"{path}/_SUCCESS"):
        raise IncompleteTableError(f"{path} holds no finished table")
    if not sample_file:
        return create_empty_df(spark, layout)
    if ".csv" not in sample_file.path.rpartition("/")[2].lower():
        return enforce_schema(spark.read.parquet(path), layout, path)
    raw_df = spark.read.options(**CSV_OPTIONS).csv(
        path, enforceSchema=False, mode="FAILFAST"
    )
    raw_df = enforce_schema(raw_df, dict.fromkeys(layout, "string"), path)
    casts = {name: f"try_cast({name} AS {dtype})" for name, dtype in layout.items()}
    cast_checks = summarize(
        raw_df, [], **{name: f"count({name}) = count({casts[name]})" for name in layout}
    )
    valid_casts = {
        name: casts[name]
        for name, is_valid in cast_checks.first().asDict().items()
        if is_valid
    }
    return enforce_schema(derive_columns(raw_df, **valid_casts), layout, path)


def write_csv(
    frame: DataFrame, path: str, partition_by: Sequence[str] = (), size: int = 0
) -> None:
    """Overwrite `path` with one CSV file per partition, each with a header and NA for null.

    Files are compressed as `.csv.gz` if `size`, the row count, exceeds `MAX_PLAIN_CSV_ROWS`.
    """
    compression_options = GZIP_OPTIONS if size > MAX_PLAIN_CSV_ROWS else {}
    writer = _replacing(frame).options(
        **CSV_OPTIONS, **compression_options, maxRecordsPerFile=0
    )
    writer.partitionBy(*partition_by).csv(claim(frame.sparkSession, path))


def write_lines(frame: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite `path` with one text file per DataFrame partition and output directory."""
    writer = _replacing(frame).option("maxRecordsPerFile", 0).partitionBy(*partition_by)
    writer.text(claim(frame.sparkSession, path), lineSep="\n")


def _replacing(frame: DataFrame) -> DataFrameWriter:
    """Return a full-table overwrite writer that adds `_SUCCESS`, regardless of session defaults."""
    return (
        frame.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )
