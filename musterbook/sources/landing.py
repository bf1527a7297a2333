"""Landing folders on a mounted share, HDFS or an object store. Listing and reading both run on the executors.

Spark's ``binaryFile`` source is unsuitable: it skips empty files and names that start with ``_``, treats brackets
in a name as a glob pattern, collects the whole listing on the driver, and cannot split a file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from musterbook.functions.routing import CSV, file_format
from musterbook.operators.ordered import cumulative_frame
from musterbook.sources import remote

cloudpickle.register_pickle_by_value(remote)


def landing_folders(spark: SparkSession, directories: Sequence[str]) -> DataFrame:
    """Build the input for ``file_manifest``, using each distinct directory path as its own ``source_folder``."""
    rows = [(directory, directory) for directory in dict.fromkeys(directories)]
    return spark.createDataFrame(rows, "source_folder string, directory string")


def file_manifest(folders_df: DataFrame) -> DataFrame:
    """List each ``source_folder``'s ``directory`` non-recursively: file name, size, UTC modification time and path.

    The result is the input listing for a load. A directory that cannot be listed fails the job, because an empty
    result would be indistinguishable from deleted exports.
    """
    listing_schema = "file_name string, size_bytes bigint, file_last_modified timestamp_ntz, path string"
    return _flat_map_on_executors(
        folders_df.select("source_folder", "directory"),
        remote.list_files,
        listing_schema,
    ).drop("directory")


@dataclass(frozen=True)
class Landing:
    """Fetches listed files for a load.

    Attributes:
        piece_bytes: CSV files above this size are read in parallel, in chunks of about this size.
            Workbooks above this size cannot be split, so the decoder reads them directly from storage.
    """

    piece_bytes: int = 32 << 20

    def fetch(self, requested_df: DataFrame) -> DataFrame:
        """Add ``file_bytes`` or ``listed_file`` to manifest rows. A large CSV file produces one row per chunk."""
        is_large = F.col("size_bytes") > self.piece_bytes
        is_csv = file_format(F.col("file_name")) == CSV
        small_files_df = requested_df.where(~is_large).withColumns(
            {"start": F.lit(0), "stop": F.col("size_bytes")}
        )
        deferred_df = requested_df.where(is_large & ~is_csv).withColumn(
            "listed_file", F.struct("path", "size_bytes")
        )
        ranges_df = small_files_df.unionByName(
            self._pieces(requested_df.where(is_large & is_csv))
        )
        ranges_df = ranges_df.unionByName(deferred_df, allowMissingColumns=True)
        return _flat_map_on_executors(
            ranges_df, remote.read_range, "file_bytes binary", rows_per_batch=1
        ).drop("start", "stop")

    def _pieces(self, files_df: DataFrame) -> DataFrame:
        """Split CSV files into byte ranges at record boundaries, without any task reading a whole file.

        To avoid splitting on a quoted newline, each range reports whether it ends inside quotes for both possible
        starting states. If the two results agree, the range resets the quote state. Otherwise it preserves or flips
        the state, so a running parity since the last reset resolves every range.
        """
        start_offsets = F.explode(
            F.sequence(
                F.lit(0).cast("long"), F.col("size_bytes") - 1, F.lit(self.piece_bytes)
            )
        )
        ranges_df = files_df.withColumn("start", start_offsets).withColumn(
            "stop", F.col("start") + self.piece_bytes
        )
        inspection_schema = ", ".join(
            f"{state} struct<cut bigint, ends_quoted boolean>"
            for state in ("outside", "inside")
        )
        inspected_df = _flat_map_on_executors(
            ranges_df, remote.inspect_range, inspection_schema
        )

        file_window = Window.partitionBy("path").orderBy("start")
        resets_state = F.col("outside.ends_quoted") == F.col("inside.ends_quoted")
        flip_count = F.count_if("outside.ends_quoted").over(
            cumulative_frame(Window.partitionBy("path", "settled").orderBy("start"))
        )
        starts_quoted = F.lag("ends_quoted", 1, False).over(file_window)
        boundaries_df = (
            inspected_df.withColumn(
                "settled", F.count_if(resets_state).over(cumulative_frame(file_window))
            )
            .withColumn("ends_quoted", flip_count % 2 == 1)
            .withColumn(
                "cut",
                F.when(starts_quoted, F.col("inside.cut")).otherwise(
                    F.col("outside.cut")
                ),
            )
            .withColumn(
                "all_seen",
                F.bool_and(F.col("outside").isNotNull()).over(
                    Window.partitionBy("path")
                ),
            )
        )
        # Boundaries are unreliable unless every range was inspected, so use a null start to fail the download.
        return boundaries_df.where(
            F.col("cut").isNotNull() | ~F.col("all_seen")
        ).select(
            *files_df.columns,
            F.when(F.col("all_seen"), F.col("cut")).alias("start"),
            F.coalesce(F.lead("cut").over(file_window), "size_bytes").alias("stop"),
        )


def _flat_map_on_executors(
    df: DataFrame,
    expand_row: Callable[[dict], Iterable[dict]],
    added_schema: str,
    rows_per_batch: int = 10_000,
) -> DataFrame:
    """Repartition small, I/O-heavy rows across all cores and flat-map them with ``expand_row``."""
    spark = df.sparkSession
    schema = StructType([*df.schema, *StructType.fromDDL(added_schema)])
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    mapper = remote.make_row_mapper(expand_row, to_arrow_schema(schema), rows_per_batch)
    return df.repartition(num_partitions, *df.columns).mapInArrow(mapper, schema)
