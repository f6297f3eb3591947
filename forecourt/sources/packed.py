"""Reconstruct the jobs' input files from folders that were packed into tables."""

import math
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    when,
)

from forecourt.operators.joins import join_parent_tables, union_all
from forecourt.sources.files import FileSystem, safe_join_path
from forecourt.sources.scratch import scratch_folder
from forecourt.sources.tables import create_local_df

LINES_PER_PART = 2_000_000

_LAYOUT_SCHEMA = (
    "file_path string, header_line string, first_part int, first_id bigint, block_width double,"
    " open_parts array<int>, open_until array<bigint>"
)
_MAX_LINE_ID = 2**63 - 1


@dataclass
class _Layout:
    """Describes how a file's line IDs are split into equal-width blocks, one per part file.

    A multiline record can span blocks. Lines with IDs up to a block's ``open_until`` value are
    therefore assigned to the part where their record started, given by ``open_parts``.
    """

    file_path: str
    header_line: str
    first_part: int
    first_id: int
    block_width: float
    open_parts: list[int]
    open_until: list[int | None]


def unpack_deliveries(
    files_df: DataFrame, lines_df: DataFrame, lines_per_part: int = LINES_PER_PART
) -> str:
    """Write the delivered files to a new scratch folder and return its path.

    Args:
        files_df: One row per file: ``file_path`` and ``header_line`` (null for a zero-byte file).
        lines_df: One row per data line: ``line_id``, ``file_path`` and ``line_text``.
        lines_per_part: Longer files are split into a folder of part files, one task per part.
            Each part contains consecutive lines and never ends inside a quoted field.
    """
    spark = files_df.sparkSession
    fs = FileSystem(spark)
    scratch_dir = scratch_folder(spark, "deliveries")
    stats_df = lines_df.groupBy("file_path").agg(
        count("*"), F.min("line_id"), F.max("line_id")
    )
    listing_df = files_df.select("file_path", "header_line").join(
        stats_df, "file_path", "left"
    )
    root = f"{scratch_dir}/folders"
    fs.make_folder(root)

    layouts, total_parts = {}, 0
    for path, header, line_count, min_id, max_id in listing_df.fillna(0).collect():
        if header is None:
            fs.write_text(safe_join_path(root, path), "")
        else:
            parts = math.ceil((line_count or 1) / lines_per_part)
            block_spec = (
                min_id,
                (max_id - min_id + 1) / parts,
                [0] * parts,
                [None] * parts,
            )
            layouts[path] = _Layout(path, header, total_parts, *block_spec)
            total_parts += parts
    if total_parts > len(layouts):
        _mark_cross_block_records(lines_df, layouts)
    if layouts:
        _write_parts(lines_df, layouts, total_parts, f"{scratch_dir}/parts")
    for path, layout in layouts.items():
        folder = f"{scratch_dir}/parts/first_part={layout.first_part}"
        source_path = folder if len(layout.open_parts) > 1 else fs.any_data_file(folder)
        fs.rename(source_path, safe_join_path(root, path))
    return root


def _layout_table(lines_df: DataFrame, layouts: dict[str, _Layout]) -> DataFrame:
    return create_local_df(
        lines_df.sparkSession, map(astuple, layouts.values()), _LAYOUT_SCHEMA
    )


def _assign_blocks(lines_df: DataFrame, layouts: dict[str, _Layout]) -> DataFrame:
    """Join lines to their file's layout and add a ``block`` index, dropping unmatched lines."""
    offset = col("line_id").cast("decimal(20,0)") - col("first_id")
    block = least((offset / col("block_width")).cast("int"), size("open_parts") - 1)
    joined_df = join_parent_tables(
        lines_df, {"file_path": _layout_table(lines_df, layouts)}
    )
    return joined_df.filter(isnotnull("first_part")).withColumn("block", block)


def _mark_cross_block_records(lines_df: DataFrame, layouts: dict[str, _Layout]) -> None:
    """Mark cross-block records in ``layouts``. An odd quote count on a line opens or closes one."""
    has_odd_quotes = regexp_count("line_text", lit('"')) % 2 == 1
    grouped = _assign_blocks(lines_df, layouts).groupBy("file_path", "block")
    stats_df = grouped.agg(
        count_if(has_odd_quotes), F.min(when(has_odd_quotes, col("line_id")))
    )
    record_start_blocks: dict[str, int] = {}
    for path, block, odd_line_count, first_odd_id in sorted(stats_df.collect()):
        starts_in_quotes = path in record_start_blocks
        if starts_in_quotes:
            layouts[path].open_parts[block] = record_start_blocks[path]
            layouts[path].open_until[block] = (
                first_odd_id if odd_line_count else _MAX_LINE_ID
            )
        if (starts_in_quotes + odd_line_count) % 2 == 0:
            record_start_blocks.pop(path, None)
        elif odd_line_count:
            record_start_blocks[path] = block


def _write_parts(
    lines_df: DataFrame, layouts: dict[str, _Layout], total_parts: int, path: str
) -> None:
    """Write one folder per file, using one task per part to write the header and sorted lines."""
    first_part = col("first_part")
    block = col("block")
    headers_df = _layout_table(lines_df, layouts).select(
        first_part,
        explode(sequence(first_part, first_part + size("open_parts") - 1)).alias(
            "part"
        ),
        col("header_line").alias("line_text"),
    )
    is_continuation = col("line_id") <= col("open_until")[block]
    part_id = first_part + when(is_continuation, col("open_parts")[block]).otherwise(
        block
    )
    data_df = _assign_blocks(lines_df, layouts).select(
        first_part, part_id.alias("part"), "line_text", "line_id"
    )
    (
        union_all([headers_df, data_df])
        .repartitionById(total_parts, "part")
        .sortWithinPartitions(first_part, asc_nulls_first("line_id"))
        .select(first_part, "line_text")
        .write.partitionBy("first_part")
        .option("maxRecordsPerFile", 0)
        .text(path)
    )


def unpack_scripts(scripts_df: DataFrame) -> str:
    """Write each ``sql_text`` to ``file_name`` in a new scratch folder and return the folder."""
    spark = scripts_df.sparkSession
    fs = FileSystem(spark)
    folder = scratch_folder(spark, "scripts")
    for name, text in scripts_df.select("file_name", "sql_text").collect():
        fs.write_text(safe_join_path(folder, name), text)
    return folder
