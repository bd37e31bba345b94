"""Content-addressed image storage that deduplicates images across paths and URLs.

Image content is immutable and keyed by SHA-256. Narrow metadata tables map each path or URL to a
digest, so moving an image or reusing a placeholder for a million titles costs only a few bytes per
row. Content is written before the metadata rows that reference it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    sha2,
    struct,
    substring_index,
    when,
)

from pagemill.operators.bloom import bloom_semi_join
from pagemill.operators.skew import fits_broadcast, skew_join
from pagemill.scratch import materialize, materialize_and_count
from pagemill.sources.files import export_files, fetch_contents
from pagemill.sources.tables import KeyedTable, Table

_CAPTURE_SCHEMA = "image_url STRING, seq BIGINT, size_bytes BIGINT, sha256 STRING"
_FILE_COLUMNS = ("path", "image_url", "seq", "size_bytes", "sha256")


class ImageStore:
    """A store of image paths, URLs and binary content.

    A *capture* is an ``image_url`` with the ``seq``, ``size_bytes`` and ``sha256`` of its response,
    and a *file* is a ``path`` with its capture. ``responses`` are rows of ``seq`` and ``content``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._contents = Table(
            spark, f"{path}/contents", "sha256 STRING, content BINARY"
        )
        self._files = KeyedTable(
            spark, f"{path}/files", f"path STRING, {_CAPTURE_SCHEMA}", keys=["path"]
        )
        self._held = KeyedTable(
            spark, f"{path}/held", _CAPTURE_SCHEMA, keys=["image_url"]
        )

    def exists(self) -> bool:
        """Return whether the files table has a committed write."""
        return self._files.exists()

    def files(self) -> DataFrame:
        """Return the metadata of all files, without their content."""
        return self._files.read()

    def read(self) -> DataFrame:
        """Return the ``path``, ``image_url``, ``seq`` and ``content`` of all files."""
        files = materialize(self.files())
        return self.with_contents(files).select("path", "image_url", "seq", "content")

    def with_contents(self, files: DataFrame) -> DataFrame:
        """Add a ``content`` column to stored file metadata without shuffling the content.

        A small DataFrame is broadcast-joined to the content table. A large one is joined to the
        Parquet file and row index of each digest, and tasks then read the content from there.
        """
        contents = self._contents.read()
        if not self._contents.exists():
            return files.limit(0).withColumn("content", lit(None).cast("binary"))
        if fits_broadcast(files):
            return contents.join(broadcast(files), "sha256")
        return fetch_contents(
            self._located(files), self._contents.path, spread_by=files.columns[0]
        )

    def export(self, files: DataFrame, root: str) -> DataFrame:
        """Export stored files under ``root`` and return the result of :func:`export_files`."""
        if not self._contents.exists() or fits_broadcast(files):
            return export_files(self.with_contents(files), root)
        return export_files(self._located(files), root, cells_under=self._contents.path)

    def _located(self, files: DataFrame) -> DataFrame:
        locations = self._contents.read().select(
            "sha256",
            substring_index("_metadata.file_path", "/", -2).alias("content_file"),
            col("_metadata.row_index").alias("content_row"),
        )
        return skew_join(files, locations, ["sha256"], spread_by=files.columns[0])

    def put(self, files: DataFrame, responses: DataFrame) -> DataFrame:
        """Upsert files (one per path), store their content and return the files as stored."""
        self._add_contents(files, responses)
        return self.file(files)

    def hold(self, captures: DataFrame, responses: DataFrame) -> DataFrame:
        """Stage captures (one per URL) whose paths may arrive later.

        Returns the latest capture of every URL staged so far.
        """
        self._add_contents(captures, responses)
        self._held.upsert(captures, order=["seq"], keys_are_unique=True)
        return self._held.read()

    def file(self, files: DataFrame) -> DataFrame:
        """Upsert files like :meth:`put`, for captures whose content is already stored.

        Each path maps to its most recently assigned URL and the latest capture of that URL. Only
        new or changed rows are written.
        """
        if not self.exists():
            return self._files.upsert(files, keys_are_unique=True)
        file_struct = struct(*_FILE_COLUMNS)
        stored = col("stored")
        is_stale = (stored["image_url"] == col("image_url")) & (
            stored["seq"] > col("seq")
        )
        latest = when(is_stale, stored).otherwise(file_struct)
        files = materialize(files)
        existing_files = self._files.lookup(files).select(
            "path", file_struct.alias("stored")
        )
        resolved_files = materialize(
            files.join(existing_files, "path", "left").select(
                inline(array(latest)), latest.eqNullSafe(stored).alias("is_stored")
            )
        )
        self._files.upsert(resolved_files.where("NOT is_stored"), keys_are_unique=True)
        return resolved_files.drop("is_stored")

    def retain(self, paths: DataFrame) -> None:
        """Delete files whose ``path`` is not in ``paths``, then drop unreferenced content."""
        self._files.retain(paths)
        references = (
            self.files().select("sha256").union(self._held.read().select("sha256"))
        )
        referenced_digests, count = materialize_and_count(references.distinct())
        if count < self._contents.read().count():
            self._contents.replace(self.with_contents(referenced_digests))

    def compact(self) -> None:
        """Compact each of the three tables into a single part without shuffling image content."""
        for table in (self._contents, self._files, self._held):
            table.compact()

    def obsolete_folders(self) -> list[str]:
        """Return the subfolders superseded by later writes, for a retention policy to remove."""
        tables = self._contents, self._files, self._held
        return [folder for table in tables for folder in table.obsolete_folders()]

    def _add_contents(self, captures: DataFrame, responses: DataFrame) -> None:
        """Store one response per new digest. ``responses`` is not scanned if there are none."""
        digests = captures.groupBy("sha256").agg(F.min("seq").alias("seq"))

        def find_new_contents(stored: DataFrame) -> DataFrame | None:
            new_digests, count = materialize_and_count(
                digests.join(stored, "sha256", "anti")
            )
            new_contents = bloom_semi_join(responses, ["seq"], new_digests)
            return (
                new_contents.withColumn("sha256", sha2("content", 256))
                if count
                else None
            )

        self._contents.extend(find_new_contents)
