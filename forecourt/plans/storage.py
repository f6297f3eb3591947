"""Report warehouse storage usage and vacuum superseded table versions."""

from collections import Counter
from collections.abc import Iterator
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from forecourt.entities import ENTITIES
from forecourt.operators.joins import union_all
from forecourt.plans.export import read_extract
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.csv_format import QUOTING
from forecourt.sources.files import FileSystem, escape_glob_path
from forecourt.sources.layers import quarantine_name
from forecourt.sources.tables import create_local_df
from forecourt.sources.versions import VersionedFolder, parse_table_label


def vacuum(spark: SparkSession, root: str) -> dict[str, int]:
    """Delete this application's superseded folders under ``root``; return bytes freed per path.

    This keeps a long-running watcher or stream from exhausting storage. Folders written by other
    applications are never deleted; ``Warehouse.superseded`` lists them for a retention policy. No
    commit references a deleted folder, so it is safe to interrupt at any point. A DataFrame created
    before its table was replaced can no longer be read after a vacuum.
    """
    fs, freed_bytes = FileSystem(spark), {}
    owned_paths = set(fs.own_folders(root))
    for table_root in sorted({path.rsplit("/", 2)[0] for path in owned_paths}):
        for path in owned_paths.intersection(
            VersionedFolder(spark, table_root).superseded()
        ):
            freed_bytes[path] = fs.remove_own_folder(path)
    return freed_bytes


def _tables(warehouse: Warehouse) -> Iterator[tuple[str, str, DataFrame, DataFrame]]:
    """Yield each table's layer, name, current rows and rows across all stored versions."""
    spark = warehouse.spark

    def scan(file_format: str, paths: list[str], **options: object) -> DataFrame:
        reader = (
            spark.read.format(file_format)
            .schema("unread string")
            .option("recursiveFileLookup", True)
        )
        df = reader.options(**options).load([escape_glob_path(path) for path in paths])
        return df.filter(~col("_metadata.file_path").contains("/rejected=true/"))

    def scan_csv(paths: list[str]) -> DataFrame:
        return scan("csv", paths, header=True, multiLine=True, **QUOTING)

    for name in ("staging", "cleaned", "production", "star"):
        layer = getattr(warehouse, name)
        for table, stored in layer.stored().items():
            if table not in map(quarantine_name, ENTITIES):
                yield name, table, stored.read(spark), scan(
                    "parquet", layer.folder.copies(table)
                )
    archive = warehouse.archive
    extracts = warehouse.extracts
    for entity in ENTITIES:
        paths = [table.path for table in archive.contents(entity).values()]
        stored = scan_csv(paths + archive.folder.copies(entity.name))
        yield "archive", entity.name, archive.read(entity), stored
    for view, entry in extracts.current().entries.items():
        stored = scan_csv([entry["path"], *extracts.copies(view)])
        yield "extract", view, read_extract(warehouse, view), stored


def storage_report(warehouse: Warehouse, freed_bytes: dict[str, int]) -> DataFrame:
    """Return each table's current and total stored row counts and bytes freed by ``vacuum``."""
    freed_by_table: Counter[tuple] = Counter()
    for path, size in freed_bytes.items():
        layer = PurePosixPath(path).parents[1].name
        freed_by_table[
            "extract" if layer == "extracts" else layer, parse_table_label(path)
        ] += size

    totals, count_dfs = [], []
    for layer, table, current, stored in _tables(warehouse):
        totals.append((layer, table, 0, 0, freed_by_table[layer, table]))
        key_columns = [lit(layer).alias("layer"), lit(table).alias("table_name")]
        count_dfs.append(current.select(*key_columns, lit(1).alias("row_count")))
        count_dfs.append(stored.select(*key_columns, lit(1).alias("stored_rows")))
    measures = ["row_count", "stored_rows", "freed_bytes"]
    schema = ", ".join(
        ["layer string, table_name string", *[f"{m} bigint" for m in measures]]
    )
    return (
        union_all([create_local_df(warehouse.spark, totals, schema), *count_dfs])
        .groupBy("layer", "table_name")
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
    )
