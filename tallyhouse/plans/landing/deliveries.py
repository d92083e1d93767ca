"""Writing, reading and parsing files in the landing folder.

A delivery is a single file or, if too large for one writer, a ``file_name=<name>`` folder of part files (volumes).
Every physical file starts with a header line. A delivery is identified by its path relative to the landing folder.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    floor,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    trim,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.functions.text import matches
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import INT, TEXT, build_schema
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.files import FILE_AGE_OPTIONS, HadoopDirectory
from tallyhouse.sources.workspace import snapshot

HEADER = "id,value"
LINES_PER_VOLUME = 100_000

# A field is either quoted, with inner quotes doubled, or contains no commas or quotes. Possessive
# quantifiers keep matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_LINE_PATTERN = rf"\A({_FIELD_PATTERN}),({_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_VOLUME_PATH_PATTERN = (
    r"\A(.*/)?file_name=(?:__HIVE_DEFAULT_PARTITION__)?([^/]*)/volume=[^/]*/[^/]*\z"
)
_SCHEME_AND_HOST_PATTERN = r"\A[^/]*+(?://[^/]*+)?+"


def restore_files(
    lines: DataFrame, folder: str, lines_per_volume: int = LINES_PER_VOLUME
) -> None:
    """Rebuild deliveries from archived ``(file_name, line_no, line_text)`` rows and append them to ``folder``."""
    partition_columns = ["file_name", "volume"]
    with_volume = lines.withColumn("volume", floor(col("line_no") / lines_per_volume))
    first_volume = F.min("volume").over(Window.partitionBy("file_name"))
    volumes = (
        with_volume.select(*partition_columns)
        .distinct()
        .withColumn("first", first_volume)
    )
    headers = volumes.where(col("volume") > col("first")).select(
        *partition_columns, lit(HEADER).alias("line_text")
    )
    sorted_lines = (
        with_volume.unionByName(headers, allowMissingColumns=True)
        .repartition(shuffle_partitions(lines.sparkSession), *partition_columns)
        .sortWithinPartitions(*partition_columns, asc_nulls_first("line_no"))
    )
    sorted_lines.select(*partition_columns, "line_text").write.mode(
        "append"
    ).partitionBy(*partition_columns).text(folder, lineSep="\r\n")


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read all lines under ``folder`` as a batch or a stream. Large files are split across tasks.

    The text source is used because Spark's CSV source drops blank lines and repairs stray quotes, and
    both must be reported here.
    """
    reader = reader.schema(build_schema(line=TEXT)).options(**FILE_AGE_OPTIONS)
    raw_lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    line = col("line")
    return raw_lines.select(
        col("_metadata.file_path").alias("path"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line"),
    )


@contextmanager
def parsed_deliveries(scanned: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Parse the :func:`scan_lines` output for ``folder`` once and yield a snapshot that multiple writes can reuse.

    Valid lines have ``id`` and ``value``, and malformed lines have ``reason`` and ``raw_line``. All four are null for headers.
    """
    with_position = scanned.withColumn("position", monotonically_increasing_id())
    # Materialize the file list too, so Spark knows it is small enough to broadcast and avoids shuffling the lines.
    with (
        snapshot(parse_lines(with_position), "lines") as lines,
        snapshot(_list_physical_files(lines, folder), "files") as files,
    ):
        is_data = col("position") != col("header_position")
        data_columns = (
            when(is_data, col(name)).alias(name)
            for name in ("id", "value", "reason", "raw_line")
        )
        yield lookup_join(lines, files, "path", how="inner").select(
            "file_name", *data_columns
        )


def _list_physical_files(lines: DataFrame, folder: str) -> DataFrame:
    header_positions = (
        lines.where("in_first_split")
        .groupBy("path")
        .agg(F.min("position").alias("header_position"))
    )
    relative_path = _relative_to(
        HadoopDirectory(lines.sparkSession, folder).uri, col("path")
    )
    return header_positions.withColumn(
        "file_name", _extract_delivery_name(relative_path)
    )


def _relative_to(folder_uri: str, path: Column) -> Column:
    """Strip the folder prefix, up to its first wildcard segment, from ``path``.

    Segments are counted rather than compared because the two paths are escaped differently.
    """
    segments = re.sub(_SCHEME_AND_HOST_PATTERN, "", folder_uri).split("/")[1:]
    depth = sum(
        1
        for _ in takewhile(
            lambda segment: segment and not re.search(r"[*?\[{]", segment), segments
        )
    )
    return regexp_replace(
        path, f"{_SCHEME_AND_HOST_PATTERN}(?:/[^/]+){{0,{depth}}}/", ""
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into a 32-bit ``id`` and untrimmed ``value``, or a rejection ``reason`` if it is malformed."""
    line = col("line")
    # Fast path: nearly all lines contain no quotes and can be split without a regex.
    is_unquoted = ~line.contains('"')

    def extract_field(position: int) -> Column:
        plain_field = substring_index(substring_index(line, ",", position), ",", -1)
        return when(is_unquoted, plain_field).otherwise(
            _unquote_field(regexp_extract(line, _LINE_PATTERN, position))
        )

    parsed = lines.withColumns(
        {
            "has_shape": when(is_unquoted, line.contains(",")).otherwise(
                line.rlike(_LINE_PATTERN)
            ),
            "id": trim(extract_field(1)),
        }
    ).withColumn(
        "id",
        when(col("has_shape") & matches("id", "[+-]?[0-9]+"), col("id").try_cast(INT)),
    )
    is_malformed = col("id").isNull()
    return parsed.withColumns(
        {
            "value": when(~is_malformed, extract_field(2)),
            "reason": when(~col("has_shape"), "bad_shape").when(is_malformed, "bad_id"),
            "raw_line": when(is_malformed, line),
        }
    ).drop("line", "has_shape")


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _extract_delivery_name(path: Column) -> Column:
    """Extract the delivery name from a URL-encoded path. The writer also escapes partition values, so those are decoded twice."""

    def decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    subfolder, name = (
        decode(regexp_extract(path, _VOLUME_PATH_PATTERN, group)) for group in (1, 2)
    )
    return when(
        path.rlike(_VOLUME_PATH_PATTERN), concat(subfolder, decode(name))
    ).otherwise(decode(path))
