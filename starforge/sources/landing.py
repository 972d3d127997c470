"""Landing zones: the full-history archive, the latest-batch folder, the CSV landing
copy, and file listings of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.sources.versions import PartedTable

# CSV dialect of the landed demographics file: commas, no header, fields with
# commas or quotes wrapped in double quotes and inner quotes doubled. Blanks
# are kept as they are on both write and read.
CSV_OPTIONS = {
    "sep": ",", "header": "false", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def archive(spark: SparkSession, path: str) -> PartedTable:
    """The full-history archive of cleaned rows, one part for each extract file."""
    return PartedTable(spark, path, schemas.CLEANED_SCHEMA)


def archive_files(df: DataFrame, path: str) -> None:
    """Put the extract files of a cleaned batch in the archive.

    A file that is there already is replaced and the others stay, so that a
    stopped or repeated landing leaves each file once.
    """
    name = F.coalesce("src_file", F.lit(""))
    files = [r.name for r in df.select(name.alias("name")).distinct().collect()]
    archive(df.sparkSession, path).replace(df, name, files)


def delta_replace(df: DataFrame, path: str) -> None:
    """Replace the latest-batch folder with exactly this batch.

    The batch must not be read from ``path`` itself: the input is resolved
    from its own source before the folder is cleared.
    """
    df.write.mode("overwrite").parquet(path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed cleaned batch (archive or latest) with its declared schema."""
    return spark.read.schema(schemas.CLEANED_SCHEMA).parquet(path)


def csv_land(df: DataFrame, path: str) -> None:
    """Write rows as the landed CSV copy, replacing the previous one.

    Text is written exactly (commas, quotes and line breaks are quoted, blanks
    kept). NULL is an empty field, empty text a quoted one.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema, failfast: bool = True) -> DataFrame:
    """Read a landed CSV against a declared schema; FAILFAST rejects malformed rows."""
    # An unquoted empty field is NULL and a quoted one is empty text.
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", nullValue="\\N")
    if failfast:
        reader = reader.option("mode", "FAILFAST")
    return reader.csv(path)


def file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` at any depth, with its size in bytes.

    The listing is a distributed ``binaryFile`` scan that never selects the
    file contents, so only metadata is read and there is no page limit.
    Hidden and marker files (names starting with ``_`` or ``.``) are skipped,
    as Spark's own readers skip them.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .load(path))
    return files.select(F.col("path"), F.col("length").cast("long").alias("length"))
