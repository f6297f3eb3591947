"""Monthly CSV archive, the only store that retains historical deliveries."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, create_map, lit, substring_index

from forecourt.entities import ENTITIES, PERIOD, Entity, Tables, get_scope_columns
from forecourt.errors import NotBuiltError
from forecourt.session import run_concurrently
from forecourt.sources.csv_format import read_csv, write_csv
from forecourt.sources.tables import create_local_df
from forecourt.sources.versions import VersionedFolder


@dataclass(frozen=True)
class ArchivedTable:
    period: str
    entity: str
    path: str
    rows: int
    load_date: str


def _schema(entity: Entity) -> str:
    return f"{entity.schema(entity.production_columns)}, load_date date"


class Archive:
    """Stores one CSV folder per production table and period, with ``load_date`` as the last column.

    Folders are moved to the fixed path ``current/<YYYY_MM>/<table>.csv`` once all writes finish.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def save(
        self, production: Tables, load_dates: Mapping[str, date]
    ) -> list[ArchivedTable]:
        """Overwrite the periods in ``load_dates``, leaving other periods unchanged.

        The ``period`` column is optional when saving a single period. A period with no rows is
        overwritten with a header-only file.
        """
        if not load_dates:
            return []
        written = run_concurrently(
            self.spark, lambda e: self._write(e, production[e], load_dates), production
        )
        tables = [
            self._install(table) for outputs in written.values() for table in outputs
        ]
        entries = {f"{table.period}/{table.entity}": asdict(table) for table in tables}
        version = self.folder.current()
        self.folder.commit(version, version.entries | entries)
        return tables

    def _install(self, table: ArchivedTable) -> ArchivedTable:
        name = f"{table.period}/{table.entity}.csv"
        return replace(table, path=self.folder.install(table.path, name))

    def _write(
        self, entity: Entity, df: DataFrame, load_dates: Mapping[str, date]
    ) -> list[ArchivedTable]:
        if not get_scope_columns(df):
            (only_period,) = load_dates
            df = df.withColumn(PERIOD, lit(only_period))
        date_map = create_map(
            *[lit(item) for pair in load_dates.items() for item in pair]
        )
        output_df = df.select(
            PERIOD, *entity.production_columns, date_map[col(PERIOD)].alias("load_date")
        )
        path = self.folder.new_path(entity.name)
        observation = Observation()
        counts = [
            count_if(col(PERIOD) == period).alias(period) for period in load_dates
        ]
        write_csv(output_df.observe(observation, *counts), path, partition_by=[PERIOD])

        tables = []
        for period, count in observation.get.items():
            folder = f"{path}/{PERIOD}={period}"
            load_date = load_dates[period].isoformat()
            if not count:
                header = ",".join(output_df.columns[1:])
                self.folder.files.write_text(f"{folder}/part-00000.csv", header + "\n")
            tables.append(ArchivedTable(period, entity.name, folder, count, load_date))
        return tables

    def contents(self, entity: Entity) -> dict[str, ArchivedTable]:
        """Return the entity's archived tables keyed by period, oldest first."""
        entries = self.folder.current().entries
        tables = (ArchivedTable(**entries[name]) for name in sorted(entries))
        return {table.period: table for table in tables if table.entity == entity.name}

    def header_line(self, table: ArchivedTable) -> str:
        fs = self.folder.files
        return fs.first_line(fs.any_data_file(table.path))

    def read(self, entity: Entity) -> DataFrame:
        """Read all periods in one scan. Filtering on ``period`` prunes the other periods' files.

        Registry numbers are read as strings to support periods archived under either rule.
        """
        schema = _schema(entity)
        folders = [table.path for table in self.contents(entity).values()]
        if not folders:
            return create_local_df(self.spark, [], f"{PERIOD} string, {schema}")
        period = substring_index(
            substring_index("_metadata.file_path", "/", -3), "/", 1
        )
        return read_csv(self.spark, folders, schema).select(period.alias(PERIOD), "*")

    def read_period(self, entity: Entity, period: str) -> DataFrame:
        """Read one period directly from its files, even if the commit metadata is lost."""
        path = self.folder.fixed_path(f"{period}/{entity.file_name}")
        if self.folder.files.any_data_file(path) is None:
            raise NotBuiltError(f"the archive has no {entity.name} for {period}")
        return read_csv(self.spark, [path], _schema(entity))

    def tables(self, entities: Iterable[Entity] = ENTITIES) -> Tables:
        return {entity: self.read(entity) for entity in entities}
