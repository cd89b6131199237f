"""Ingest servicer files exactly once as they arrive in the landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanflow.sources import servicer_files
from loanflow.sources.incremental import PartedTable
from loanflow.sources.servicer_files import FILE_LOG_SCHEMA, PARSED_LINE_SCHEMA
from loanflow.sources.tables import create_empty_df
from loanflow.streaming.job import StreamJob

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class FileLanding(StreamJob):
    """Appends each batch to `lines`, partitioned by outcome, and one row per file to `file_log`.

    Each file, or directory of part files, must be moved into the landing directory atomically.
    """

    feeds = ("snapshot_lines",)

    def __init__(self, spark: SparkSession, output_dir: str, **sizing):
        super().__init__(spark, output_dir, **sizing)
        self.lines = PartedTable(
            spark, f"{output_dir}/lines", PARSED_LINE_SCHEMA, "batch", ["outcome"]
        )
        self.log = PartedTable(spark, f"{output_dir}/file_log", FILE_LOG_SCHEMA)

    def source(self, folder: str) -> DataFrame:
        """Return a stream of new file paths. File contents are read later, in `process`."""
        files_df = self.reader().load(
            folder, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
        return files_df.select("path")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = create_empty_df(batch_df.sparkSession, PARSED_LINE_SCHEMA)
        if paths := [row.path for row in batch_df.collect()]:
            lines_df = servicer_files.read_lines(batch_df.sparkSession.read, paths)
            parsed_df = servicer_files.parse_lines(lines_df, self.output_dir)
        parsed_df = self.lines.append(batch_id, parsed_df)
        self.log.append(batch_id, servicer_files.build_file_log(parsed_df))

    def result(self) -> DataFrame:
        return self.log.read()

    def start(self, *inputs: str, every: str | None = None) -> StreamingQuery:
        with servicer_files.small_file_packing(self.spark):
            return super().start(*inputs, every=every)

    def loaded(self) -> DataFrame:
        """Return the typed snapshots from all ingested files."""
        return servicer_files.filter_loaded_lines(self.lines.read())

    def rejected(self) -> DataFrame:
        """Return the quarantined lines from all ingested files, with their rejection reasons."""
        return servicer_files.filter_rejected_lines(self.lines.read())
