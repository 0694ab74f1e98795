"""Streaming file sources for landing directories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    replace,
    substr,
    substring_index,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

# A restored file is stored as a partition directory ``restored=~<name>``, where the name is
# URL-encoded with ``~`` in place of ``%``.
RESTORED_COLUMN = "restored"
_RESTORED_PREFIX = f"{RESTORED_COLUMN}=~"

# By default, a file stream ignores files more than a week older than the newest one, and produces
# a smaller batch when its cached file listing is exhausted.
_READ_ALL_FILES_OPTIONS = {"maxFileAge": "36500d", "maxCachedFiles": "0"}


def stream_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str | None,
    files_per_batch: int | None = None,
    **options,
) -> DataFrame:
    """Stream the files under ``folder``, oldest first. By default, a batch reads all pending files.

    If ``schema`` is None, it is inferred from the existing files.
    """
    options.setdefault("recursiveFileLookup", True)
    if schema is None:
        schema = spark.read.load(
            folder, file_format, inferSchema=True, **options
        ).schema
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = files_per_batch
    return spark.readStream.load(
        folder, file_format, schema, **_READ_ALL_FILES_OPTIONS, **options
    )


def restored_partition_value(file_name: Column) -> Column:
    """Encode a file name as a ``RESTORED_COLUMN`` partition value that Spark won't skip or alter."""
    encoded = replace(url_encode(file_name), lit("*"), lit("%2A"))
    escaped = replace(encoded, lit("._COPYING_"), lit("%2E_COPYING_"))
    return concat(lit("~"), replace(escaped, lit("%"), lit("~")))


def source_file_name() -> Column:
    """Return the base name of the regular or restored file that a row was read from."""
    # Spark reports the name as a URI component, where a plus sign is literal, not an encoded space.
    name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    parent_dir = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    encoded = replace(
        substr(parent_dir, lit(len(_RESTORED_PREFIX) + 1)), lit("~"), lit("%")
    )
    return when(
        parent_dir.startswith(_RESTORED_PREFIX), try_url_decode(encoded)
    ).otherwise(name)
