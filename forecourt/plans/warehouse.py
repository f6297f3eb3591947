"""Storage layout for a warehouse's tables, views, archive, extracts and reports."""

from pyspark.sql import SparkSession

from forecourt.operators.joins import HotIds
from forecourt.operators.star import Star
from forecourt.sources.archive import Archive
from forecourt.sources.files import FileSystem, unique_name
from forecourt.sources.layers import Layer
from forecourt.sources.versions import VersionedFolder


class Warehouse:
    """All datasets stored under one root folder, populated by ``forecourt.plans.steps``.

    If ``schema`` is set, the star tables and views are also registered under it in the SQL catalog.
    ``hot_ids`` holds the skewed join keys from this instance's last star build; it is not persisted.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.staging = Layer(spark, f"{root}/staging")
        self.cleaned = Layer(spark, f"{root}/cleaned")
        self.production = Layer(spark, f"{root}/production")
        self.star = Layer(spark, f"{root}/star")
        self.results = Layer(spark, f"{root}/results")
        self.archive = Archive(spark, f"{root}/archive")
        self.views = VersionedFolder(spark, f"{root}/views")
        self.extracts = VersionedFolder(spark, f"{root}/extracts")
        self.backfills = VersionedFolder(spark, f"{root}/backfills")
        self.hot_ids: HotIds | None = None

    def read_star(self, spark: SparkSession | None = None) -> Star:
        """Read the star schema using ``spark``, which defaults to the warehouse's session."""
        stored = self.star.stored()
        return Star(
            **{name: table.read(spark or self.spark) for name, table in stored.items()}
        )

    def current_period(self) -> str | None:
        """Return the period loaded in the star schema, or None before the first refresh."""
        return self.star.notes().get("period")

    def write_report(self, run_type: str, content: dict) -> str:
        """Write a JSON report to the warehouse's run history and return its path."""
        path = f"{self.root}/reports/{run_type}-{unique_name()}.json"
        FileSystem(self.spark).write_json(path, content)
        return path

    def superseded(self) -> list[str]:
        """List the folders superseded by later runs or orphaned by failed runs."""
        layers = (self.staging, self.cleaned, self.production, self.star, self.results)
        folders = [layer.folder for layer in (*layers, self.archive)]
        return [
            path
            for f in (*folders, self.extracts, self.backfills)
            for path in f.superseded()
        ]
