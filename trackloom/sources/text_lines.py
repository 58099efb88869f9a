"""Read delimited files as raw lines so that invalid ones can be quarantined unmodified."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read lines from the files matching `pattern`, skipping each file's first line and any blank lines.

    The columns are `file_name`, `file_path`, `place` and `line`. `place` is the line's sort key within its file.
    Large files are split across tasks.
    """
    # Number the lines explicitly, since the CSV reader would treat the first non-blank line as the header.
    raw_lines = spark.read.text(pattern).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "value AS line",
    )
    numbered_lines = raw_lines.mapInArrow(
        _number_within_splits, "uri string, start bigint, line string, row bigint"
    )
    path_expr = "url_decode(replace(uri, '+', '%2B'))"
    return numbered_lines.filter(
        "(start > 0 OR row > 0) AND trim(line) != ''"
    ).selectExpr(
        f"substring_index({path_expr}, '/', -1) AS file_name",
        f"{path_expr} AS file_path",
        "struct(start, row) AS place",
        "line",
    )


def _number_within_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add a zero-based row number within each file split.

    Relies on a task reading its splits sequentially, each in file order.
    """
    current_split_id, row_offset = None, 0
    for batch in batches:
        split_ids = batch["split"].to_numpy()
        indices = np.arange(len(batch))
        is_split_start = np.append(
            split_ids[0] != current_split_id, split_ids[1:] != split_ids[:-1]
        )
        row_numbers = indices - np.maximum.accumulate(
            np.where(is_split_start, indices, -row_offset)
        )
        current_split_id = split_ids[-1]
        row_offset = row_numbers[-1] + 1
        yield batch.drop_columns("split").append_column("row", pa.array(row_numbers))


def get_archived_lines(archive: DataFrame) -> DataFrame:
    """Filter header and blank lines out of an archive table of `(file_name, line_no, line)`."""
    return archive.filter("line_no > 1 AND trim(line) != ''")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines with a rejection `reason`, as rows for a quarantine table."""
    return parsed.filter("reason IS NOT NULL").select(
        "file_name", "file_path", "line", "reason"
    )


def nullify_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set `line` to null for valid rows, which halves the checkpoint size of parsed lines."""
    return parsed.selectExpr(
        "* EXCEPT (line)", "if(reason IS NULL, NULL, line) AS line"
    )
