"""Import images from a downloader's output folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit

from pagemill.plans.books.images import content_summary_columns
from pagemill.sources.files import import_files
from pagemill.sources.warehouse import Warehouse

MANIFEST_FILENAME = "manifest.jsonl"
MANIFEST_SCHEMA = "path STRING, url STRING"


def import_image_folder(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load the images listed in a folder's manifest into a table of URLs and binary content.

    The manifest, ``manifest.jsonl`` in the folder, gives each file's relative ``path`` and its
    ``url``. Returns one row per entry indicating whether the file was found; entries with a
    missing file are also quarantined.
    """
    reader = spark.read.schema(MANIFEST_SCHEMA).option("mode", "FAILFAST")
    store = Warehouse(spark, warehouse)
    images = store["downloaded_images"].replace(
        import_files(reader.json(f"{data_dir}/{MANIFEST_FILENAME}"), data_dir)
    )
    missing = images.where("content IS NULL").select(
        coalesce("path", "url").alias("file_name"), lit("no_file").alias("reason")
    )
    store["rejected_files/downloads"].upsert(missing)
    return images.select(
        "url", isnotnull("content").alias("found"), *content_summary_columns()
    )
