"""Archive table of export files, with one row per file version."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.routing import CSV, file_format
from musterbook.storage import Location, stage

# Adds ``file_bytes`` to a file listing. Files that fail to download are omitted or have null bytes. A large CSV
# file may be returned as several rows, each a chunk that starts with the file's header. A workbook may instead be
# returned as a ``listed_file`` reference (path and size) for the decoder to open.
Fetch = Callable[[DataFrame], DataFrame]

# Matches one CSV record, including any leading BOM or empty lines, in text decoded as one character per byte.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
_CSV_RECORD_PATTERN = rf"(?!\z)(?:\A\xEF\xBB\xBF)?+[\r\n]*+{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+(?:[\r\n]|\z)"

_RANGES_PER_GROUP = 16


@dataclass(frozen=True)
class Archive:
    """A table with ``version_id``, ``source_folder``, ``file_name``, ``file_last_modified`` and ``file_bytes``.

    Attributes:
        piece_bytes: CSV files above this size are split into chunks for parallel decoding.
        piece_records: maximum number of records per chunk.
        lot_versions: maximum number of version ids per lookup batch, small enough to broadcast.
    """

    table: DataFrame
    piece_bytes: int = 4 << 20
    piece_records: int = 10_000
    lot_versions: int = 1_000_000

    def index(self) -> DataFrame:
        """Return file metadata without ``file_bytes``, using the version id as ``file_id``."""
        return self._identified().drop("file_bytes")

    def pieces(self) -> DataFrame:
        """Return all files, with large CSV files split into chunks.

        ``first_row`` is a chunk's row offset in its file, or null for an unsplit file.
        """
        return self._in_pieces(self._identified())

    def fetch(self, requested_df: DataFrame) -> DataFrame:
        """Return ``pieces`` for the requested versions found in the archive, using their archived file names."""
        archived_df = self._versions(requested_df).select(
            "version_id", "file_name", "file_bytes"
        )
        return self._in_pieces(
            archived_df.join(requested_df.drop("file_name"), "version_id")
        )

    def extract(self, requested_df: DataFrame, target: Location) -> Archive:
        """Stage the requested versions at ``target`` and return them as an archive for repeated fetches."""
        return replace(self, table=stage(self._versions(requested_df), target))

    def _identified(self) -> DataFrame:
        return self.table.withColumn("file_id", F.col("version_id"))

    def _versions(self, requested_df: DataFrame) -> DataFrame:
        """Filter the archive to the requested versions.

        Range predicates enable file skipping, and a broadcast semi join drops the remaining unrequested rows
        without shuffling their bytes.
        """
        ids_df = requested_df.select("version_id")
        matched_dfs = [self.table.limit(0)]
        for predicate in self._lots(ids_df.dropna().distinct()):
            matched_dfs.append(
                self.table.filter(predicate).join(
                    F.broadcast(ids_df.filter(predicate).distinct()),
                    "version_id",
                    "left_semi",
                )
            )
        return reduce(DataFrame.unionByName, matched_dfs)

    def _lots(self, ids_df: DataFrame) -> Iterator[Column]:
        """Yield a range predicate per batch of at most ``lot_versions`` ids, excluding the widest gaps between ids."""
        version_id = F.col("version_id")
        while len(
            batch_ids := ids_df.orderBy(version_id)
            .limit(self.lot_versions)
            .toArrow()[0]
            .to_numpy()
        ):
            split_indices = (
                np.sort(np.argsort(np.diff(batch_ids))[1 - _RANGES_PER_GROUP :]) + 1
            )
            yield reduce(
                operator.or_,
                (
                    version_id.between(int(id_range[0]), int(id_range[-1]))
                    for id_range in np.split(batch_ids, split_indices)
                ),
            )
            if len(batch_ids) < self.lot_versions:
                return
            ids_df = ids_df.filter(version_id > int(batch_ids[-1]))

    def _in_pieces(self, files_df: DataFrame) -> DataFrame:
        """Split large CSV files into chunks and union them with the remaining files.

        Chunks are always repartitioned. Unsplit files are shuffled only if the scan has fewer partitions than
        the default parallelism.
        """
        spark = files_df.sparkSession
        parallelism = spark.sparkContext.defaultParallelism
        is_large_csv = (F.length("file_bytes") > self.piece_bytes) & (
            file_format(F.col("file_name")) == CSV
        )
        unsplit_df = files_df.filter(~is_large_csv.eqNullSafe(True))
        if self.table.rdd.getNumPartitions() < parallelism:
            unsplit_df = unsplit_df.repartition(parallelism, "file_id")
        return unsplit_df.unionByName(
            self._cut(files_df.filter(is_large_csv)), allowMissingColumns=True
        )

    def _cut(self, files_df: DataFrame) -> DataFrame:
        text = F.decode("file_bytes", _BYTE_PRESERVING_ENCODING)
        # Everything after an unclosed quote goes into a final chunk, which the decoder then rejects.
        chunk_pattern = F.lit(
            rf"(?:{_CSV_RECORD_PATTERN}){{1,{self.piece_records}}}+|(?s:.+)"
        )
        chunk_cols = {
            "_header": F.regexp_extract(text, rf"\A{_CSV_RECORD_PATTERN}", 0),
            "_pieces": F.regexp_extract_all(text, chunk_pattern, 0),
        }
        header = F.when(F.col("_piece_no") > 0, F.col("_header")).otherwise("")
        return (
            files_df.withColumns(chunk_cols)
            .select("*", F.posexplode_outer("_pieces").alias("_piece_no", "_piece"))
            .withColumn(
                "file_bytes",
                F.encode(F.concat(header, "_piece"), _BYTE_PRESERVING_ENCODING),
            )
            .select(
                *files_df.columns,
                (F.col("_piece_no") * self.piece_records).alias("first_row"),
            )
            .repartition("file_id", "first_row")
        )
