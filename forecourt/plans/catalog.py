"""Catalog of the views published on a warehouse's star schema.

Definitions are persisted in the warehouse so that later applications can use them. Each read
runs against the star schema that is current at read time.
"""

import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from forecourt.errors import NotBuiltError, summarize_error
from forecourt.operators.views import (
    STANDARD_VIEWS,
    VIEWS_ON_TOTALS,
    day_totals,
    standard_view,
)
from forecourt.plans.warehouse import Warehouse
from forecourt.session import isolated_session, run_concurrently
from forecourt.settings import Settings
from forecourt.sources.files import FileInfo, FileSystem, escape_glob_path
from forecourt.sources.layers import StoredTable
from forecourt.sources.scratch import temporary_copy

logger = logging.getLogger(__name__)

_VIEW_NAME = re.compile(r"[A-Za-z0-9_]+")


@dataclass(frozen=True)
class PublishResult:
    """Result of publishing one SQL file: ``published``, ``skipped`` (empty file) or ``failed``."""

    view_name: str
    status: str
    row_count: int | None = None
    error: str | None = None


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _create_persistent_view(
    session: SparkSession, name: str, table: StoredTable, schema: StructType
) -> None:
    """Create a persistent view on a stored table. Unlike a table, replacing it touches no files."""
    if table.rows:
        path = escape_glob_path(unquote(FileSystem(session).uri(table.path)))
        query = (
            f"SELECT {', '.join(schema.names)} FROM parquet.{_quote_identifier(path)}"
        )
    else:
        null_exprs = (
            f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in schema
        )
        query = f"SELECT {', '.join(null_exprs)} WHERE false"
    session.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _evaluate_and_count(view_df: DataFrame) -> int:
    """Count a view's rows while evaluating every column, which a plain count would prune."""
    metrics = Observation()
    view_df.observe(metrics, count("*").alias("rows")).write.format("noop").mode(
        "append"
    ).save()
    return metrics.get["rows"]


class ViewCatalog:
    """Publishes views and resolves them in an isolated session with only the six star tables.

    A view therefore cannot shadow a table that another view uses, and publish order does not
    matter. If the warehouse has a schema, definitions may also use schema-qualified table names.
    """

    def __init__(self, warehouse: Warehouse, settings: Settings):
        self._warehouse = warehouse
        self._settings = settings
        self._session = isolated_session(warehouse.spark)
        # A schema's tables are views that query files directly, which requires runSQLOnFiles.
        self._session.conf.set("spark.sql.runSQLOnFiles", bool(warehouse.schema))
        self._star = warehouse.read_star(self._session)
        folder = warehouse.star.folder
        self._star_folder = unquote(urlsplit(folder.files.uri(folder.root)).path) + "/"
        for name, table in self._star.sql_tables().items():
            table.createTempView(name)

    def names(self) -> list[str]:
        return sorted(self._warehouse.views.current().entries)

    def view(self, name: str, totals_df: DataFrame | None = None) -> DataFrame:
        """Return a published view. Standard views are available even before they are published."""
        definition = self._warehouse.views.current().entries.get(name, {})
        if sql := definition.get("sql"):
            return self._query(sql)
        if name not in STANDARD_VIEWS:
            raise NotBuiltError(f"no view named {name} has been published")
        return standard_view(name, self._star, self._settings, totals_df)

    @contextmanager
    def shared_totals(self, view_names: Iterable[str]) -> Iterator[DataFrame | None]:
        """Yield daily totals to pass to ``view``, so the given views share one fact table scan.

        The totals are valid until the context exits. Yields None if fewer than two views would use
        them or if computing them fails; each view then scans the facts and succeeds or fails
        independently.
        """
        definitions = self._warehouse.views.current().entries
        standard_names = {
            name for name in view_names if not definitions.get(name, {}).get("sql")
        }
        with ExitStack() as stack:
            totals_df = None
            if len(standard_names.intersection(VIEWS_ON_TOTALS)) > 1:
                try:
                    daily_df = day_totals(self._star.fct_orders)
                    totals_df = stack.enter_context(
                        temporary_copy(daily_df, "day-totals")
                    )
                except Exception as error:
                    logger.warning(
                        "the views share no totals: %s", summarize_error(error)
                    )
            yield totals_df

    def register(self) -> dict[str, str]:
        """Register the star tables and all views as temp views in the warehouse's own session.

        Returns an error message per view that no longer resolves. The rest are still registered.
        """
        spark = self._warehouse.spark
        star = self._warehouse.read_star()
        for name, table in star.sql_tables().items():
            table.createOrReplaceTempView(name)

        def register_view(name: str, sql: str | None) -> None:
            view_df = (
                spark.sql(sql) if sql else STANDARD_VIEWS[name](star, self._settings)
            )
            view_df.createOrReplaceTempView(self._public_name(name))

        return self._for_each_view(register_view)

    def _public_name(self, name: str) -> str:
        """Return the quoted view name, suffixed with ``_view`` if it would shadow a star table."""
        return _quote_identifier(
            f"{name}_view" if name.lower() in self._star.tables() else name
        )

    def _for_each_view(
        self, action: Callable[[str, str | None], None]
    ) -> dict[str, str]:
        errors = {}
        for name, definition in self._warehouse.views.current().entries.items():
            try:
                action(name, definition["sql"])
            except Exception as error:
                errors[name] = summarize_error(error)
                logger.warning("view %s: %s", name, errors[name])
        return errors

    def _open_schema(self) -> SparkSession:
        """Create the schema if needed, refresh its star tables and return a session using it."""
        session = isolated_session(self._warehouse.spark)
        schema = _quote_identifier(self._warehouse.schema)
        session.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        session.sql(f"USE {schema}")
        # Without this, Spark rejects persistent views with unaliased columns such as count(*).
        session.conf.set("spark.sql.legacy.allowAutoGeneratedAliasForView", "true")
        for name, table in self._warehouse.star.stored().items():
            _create_persistent_view(
                session, name, table, self._star.sql_tables()[name].schema
            )
        return session

    def _update_schema(self) -> None:
        """Sync all views to the SQL catalog. Standard views are backed by materialized results."""
        results = self._warehouse.results
        definitions = self._warehouse.views.current().entries
        standard_names = [
            name for name, definition in definitions.items() if not definition["sql"]
        ]
        tables = run_concurrently(
            self._session, lambda n: results.write(n, self.view(n)), standard_names
        )
        results.publish(tables)
        session = self._open_schema()

        def create_view(name: str, sql: str | None) -> None:
            if sql:
                session.sql(
                    f"CREATE OR REPLACE VIEW {self._public_name(name)} AS {sql}"
                )
            else:
                _create_persistent_view(
                    session, name, tables[name], StructType.fromDDL(tables[name].schema)
                )

        self._for_each_view(create_view)

    def publish_standard_views(self) -> None:
        """Publish the six standard views, except those overridden by a SQL file."""
        self._define(dict.fromkeys(sorted(STANDARD_VIEWS.keys() - self.names())))

    def publish_folder(self, folder: str) -> list[PublishResult]:
        """Create or replace one view per ``.sql`` file. If a file fails, its view is unchanged."""
        fs = self._warehouse.views.files
        if not fs.exists(folder):
            raise FileNotFoundError(f"no folder of view definitions at {folder}")
        if self._warehouse.schema:
            self._open_schema()
        scripts = [
            f
            for f in fs.children(folder)
            if f.name.endswith(".sql") and not f.is_folder
        ]
        results = run_concurrently(self._session, self._try_script, scripts).values()
        self._define({result.view_name: sql for result, sql in results if sql})
        return [result for result, _ in results]

    def _try_script(self, script: FileInfo) -> tuple[PublishResult, str | None]:
        name = script.name.removesuffix(".sql")
        try:
            text = self._warehouse.views.files.read_text(script.path).strip()
            if not text:
                return PublishResult(name, "skipped"), None
            if not _VIEW_NAME.fullmatch(name):
                raise ValueError(
                    "a view's name takes only ASCII letters, digits and underscores"
                )
            sql = text.removesuffix(";")
            view_df = self._query(sql)
            if self._warehouse.schema and not all(
                map(self._is_in_star, view_df.inputFiles())
            ):
                raise ValueError("a view may read only the tables of the star schema")
            return PublishResult(name, "published", _evaluate_and_count(view_df)), sql
        except Exception as error:
            return PublishResult(name, "failed", error=summarize_error(error)), None

    def _is_in_star(self, file_uri: str) -> bool:
        return unquote(urlsplit(file_uri).path).startswith(self._star_folder)

    def _query(self, sql: str) -> DataFrame:
        # Spark runs commands such as DROP TABLE eagerly. DESCRIBE QUERY rejects non-queries first.
        self._session.sql(f"DESCRIBE QUERY {sql}")
        return self._session.sql(sql)

    def _define(self, sql_by_name: Mapping[str, str | None]) -> None:
        """Upsert view definitions. An entry with no SQL refers to the standard view of that name."""
        base_commit = self._warehouse.views.current()
        new_entries = {name: {"sql": sql} for name, sql in sql_by_name.items()}
        self._warehouse.views.commit(base_commit, base_commit.entries | new_entries)
        if self._warehouse.schema:
            self._update_schema()
