"""Read and write submissions as JSON-lines files partitioned by date.

Lines are read as text rather than JSON so that malformed records reach validation unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    replace,
    shiftrightunsigned,
    substr,
    substring_index,
    uuid,
    when,
    xxhash64,
)

from crowdpulse.functions.times import utc_date

_BYTE_ORDER_MARK = "\ufeff"


def write_submission_files(submissions: DataFrame, path: str) -> None:
    """Write non-null request bodies to a new directory, replacing line breaks with spaces.

    Readers strip a byte order mark (BOM) at the start of a file. Bodies that start with a BOM are
    therefore prefixed with a space and written to the `padded=true` partition, so that the space
    can be removed on read.
    """
    body = col("request_body")
    has_bom = body.startswith(_BYTE_ORDER_MARK)
    line = when(has_bom, concat(lit(" "), body)).otherwise(body)
    for line_break in "\r\n":
        line = replace(line, lit(line_break), lit(" "))
    received_date = utc_date("received_at").alias("received_date")
    lines = submissions.filter(body.isNotNull()).select(
        line, received_date, has_bom.alias("padded")
    )
    lines.write.partitionBy("received_date", "padded").text(path)


def read_submission_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read each line as a `request_body`, with `received_date` parsed from its partition path."""
    reader = spark.readStream if streaming else spark.read
    # Partition discovery would fail on a directory that has no date partitions yet.
    partition_suffix = substring_index("_metadata.file_path", "/received_date=", -1)
    unpadded = when(partition_suffix.contains("/padded=true/"), substr("value", lit(2)))
    return reader.text(path, recursiveFileLookup=True).select(
        coalesce(unpadded, "value").alias("request_body"),
        substring_index(partition_suffix, "/", 1)
        .try_cast("date")
        .alias("received_date"),
    )


def to_requests(lines: DataFrame) -> DataFrame:
    """Add a `request_id` to each line and set `received_at` to the current timestamp.

    IDs are random because lines may be duplicates.
    """
    request_id = shiftrightunsigned(xxhash64(uuid()), 1)
    return lines.withColumns(
        {"request_id": request_id, "received_at": current_timestamp()}
    )
