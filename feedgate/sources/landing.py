"""CSV landing zone source, read line by line so that large files can be split across tasks.

Files are stored in ``<root>/feed=<feed name>/``. A file may also arrive as multiple parts, each
with its own header, in a ``file=<name>/`` directory. Files are UTF-8 with LF or CRLF line endings
and an optional byte order mark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from feedgate.functions.csv import DATE_FORMAT
from feedgate.functions.text import literal
from feedgate.model import Feed
from feedgate.runtime import session_with_conf
from feedgate.sources.storage import Storage

MIN_PART_LINES = 10_000
MAX_PART_LINES = 1_000_000
MIN_SPLIT_BYTES = 1 << 20
MAX_SPLIT_BYTES = 128 << 20

# Split on LF only; carriage returns are left for the parser to handle.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_RECORD_OPTIONS = _TEXT_OPTIONS | {
    "multiLine": "true",
    "escape": '"',
    "columnNameOfCorruptRecord": "text",
}
# The placeholder Spark uses in directory names for an empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Landing:
    """Reads and writes each feed's CSV files under ``root``.

    With ``multiline``, quoted values may contain line breaks. Each file is then read by a single
    task, and an unclosed quote merges the following lines into one rejected record.
    """

    spark: SparkSession
    root: str
    multiline: bool = False

    @cached_property
    def storage(self) -> Storage:
        return Storage(self.spark, self.root)

    def folder(self, feed: Feed) -> str:
        return f"{self.root}/feed={feed.name}"

    def lines(self, feed: Feed) -> DataFrame:
        """Return ``file_name``, ``line`` and ``is_header`` for every line in the feed's files."""
        paths = [self.folder(feed)] if self.storage.exists(self.folder(feed)) else []
        total_bytes = sum(map(self.storage.size, paths))
        session = self._session(
            self._share(total_bytes, MIN_SPLIT_BYTES, MAX_SPLIT_BYTES)
        )
        return mark_headers(
            _with_file_metadata(feed, self._records(session.read, paths))
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Stream lines from the feed's new files. Pass each micro-batch to :func:`mark_headers`."""
        self.storage.make_folder(self.folder(feed))
        reader = self._session(MAX_SPLIT_BYTES).readStream.option(
            "maxFileAge", "36500d"
        )
        return _with_file_metadata(feed, self._records(reader, self.folder(feed)))

    def export(self, feed: Feed, rows: DataFrame) -> None:
        """Write rows to the feed's directory in the input CSV format. Never overwrites."""
        rows.select(feed.columns).write.csv(
            self.folder(feed),
            header=True,
            escape='"',
            dateFormat=DATE_FORMAT,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def restore(self, archive_df: DataFrame, feeds: Sequence[Feed]) -> None:
        """Rebuild landing files from archived lines. ``root`` must not exist yet.

        Large files are written in parts so that no single task has to write all of one.
        """
        feed_names = [feed.name for feed in feeds]
        part = f"line_no div {self._share(archive_df.count(), MIN_PART_LINES, MAX_PART_LINES)} AS part"
        lines_df = archive_df.filter(F.col("feed").isin(feed_names)).selectExpr(
            "feed",
            "file_name AS file",
            part,
            "line_no = 1 AS is_header",
            "line_no",
            "line",
        )
        keys = ["feed", "file", "part"]
        header_cases = " ".join(
            f"WHEN '{f.name}' THEN '{','.join(f.columns)}'" for f in feeds
        )
        header = f"coalesce(max(header), CASE feed {header_cases} END) AS line"
        parts_df = lines_df.selectExpr(
            *keys, "if(is_header, line, NULL) AS header"
        ).distinct()
        headers_df = (
            parts_df.groupBy(*keys)
            .agg(F.expr(header))
            .withColumn("is_header", F.lit(True))
        )
        sorted_df = (
            headers_df.unionByName(
                lines_df.filter("NOT is_header"), allowMissingColumns=True
            )
            .repartition(*keys)
            .sortWithinPartitions(*keys, F.desc("is_header"), "line_no")
        )
        sorted_df.select(*keys, "line").write.partitionBy(*keys).text(self.root)

    def _records(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        if not self.multiline:
            return reader.schema("line string").options(**_TEXT_OPTIONS).text(paths)
        # Use the CSV reader only to find record boundaries: any record that does not parse as a
        # boolean is returned intact in the corrupt record column.
        df = (
            reader.schema("flag boolean, text string")
            .options(**_RECORD_OPTIONS)
            .csv(paths)
        )
        return df.selectExpr(
            "coalesce(text, string(flag), '\"\"') AS line", "_metadata"
        )

    def _share(self, total: int, min_size: int, max_size: int) -> int:
        """Divide ``total`` by the default parallelism and clamp the result to the given bounds."""
        return min(
            max(total // self.spark.sparkContext.defaultParallelism, min_size), max_size
        )

    def _session(self, split_bytes: int) -> SparkSession:
        """Return a session that reads one file split per task, as :func:`mark_headers` requires."""
        conf = {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": str(split_bytes),
            "spark.sql.files.maxPartitionNum": str(2**31 - 1),
        }
        return session_with_conf(self.spark, conf)


def mark_headers(lines_df: DataFrame) -> DataFrame:
    """Add ``is_header``, which is true for the first line of each file regardless of its content.

    Each task reads one split, so the header is the first row of a task whose split starts at
    offset 0. This avoids both a shuffle and a second pass.
    """
    is_first_row = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    return lines_df.selectExpr(
        "file_name", "line", f"{is_first_row} AND starts_file AS is_header"
    )


def _with_file_metadata(feed: Feed, text: DataFrame) -> DataFrame:
    """Return each line with its source file name and whether its split starts at offset 0."""
    relative_path = (
        f"substring_index(_metadata.file_path, {literal(f'/feed={feed.name}/')}, -1)"
    )
    entry = _url_decode_sql(f"substring_index({relative_path}, '/', 1)")
    starts_file = "_metadata.file_block_start = 0 AS starts_file"
    lines_df = text.selectExpr(f"{entry} AS entry", "line", starts_file)
    # A multipart file's directory name is escaped like any partition value, so decode it again.
    multipart_name = _url_decode_sql(
        f"replace(substring(entry, 6), '{_EMPTY_PARTITION}', '')"
    )
    name = f"coalesce(if(startswith(entry, 'file='), {multipart_name}, NULL), entry) AS file_name"
    return lines_df.selectExpr(name, "line", "starts_file")


def _url_decode_sql(text: str) -> str:
    return f"try_url_decode(replace({text}, '+', '%2B'))"
