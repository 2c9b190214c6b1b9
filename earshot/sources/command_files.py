"""Read and write voice command files as CSV with a header.

Records end with a line feed. Quoted values escape inner quotes by doubling them and may contain
commas and line breaks. An unquoted empty field is null, and `""` is an empty string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.schema import VOICE_COMMANDS

CORRUPT_RECORD_COL = "unparsed_record"

CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_command_files(commands_df: DataFrame, folder: str) -> None:
    """Append `commands_df` to a folder as one CSV file per partition."""
    writer = commands_df.select(VOICE_COMMANDS.columns).write.options(**CSV_OPTIONS)
    writer.csv(folder, mode="append")


def stream_command_files(
    spark: SparkSession, folder: str, files_per_batch: int = 0
) -> DataFrame:
    """Stream the CSV records in a folder, adding each record's source path as `file`.

    A record that does not match the declared schema keeps its raw text in `CORRUPT_RECORD_COL`.
    A file whose header does not match the schema raises an error.
    """
    reader = spark.readStream.options(**CSV_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    records_df = reader.csv(
        folder,
        schema=f"{VOICE_COMMANDS.ddl}, {CORRUPT_RECORD_COL} string",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COL,
        enforceSchema=False,
        multiLine=True,
        # Spark reads values equal to nullValue (default "") as null. A random sentinel preserves "".
        nullValue=uuid.uuid4().hex,
    )
    return records_df.withColumn("file", col("_metadata.file_path"))
