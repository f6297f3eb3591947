"""The four steps that populate the warehouse layers: load, clean, promote and build the star schema.

Each step writes its tables concurrently and publishes them together at the end, so a failure
leaves the layer at its last published version. Each step returns the row counts it wrote.
"""

from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from forecourt.entities import (
    ENTITIES,
    ORDERS,
    PERIOD,
    Entity,
    Tables,
    get_scope_columns,
)
from forecourt.errors import is_read_failure
from forecourt.functions.rules import REASON
from forecourt.operators import cleaning, promotion, star
from forecourt.operators.facts import (
    PARENT_COLUMNS,
    build_facts,
    build_facts_from_joined,
    in_calendar,
    prune_parent_columns,
)
from forecourt.operators.joins import HotIds, find_hot_ids, union_all
from forecourt.operators.parsing import ERROR_DETAIL_COLUMNS, parse_records
from forecourt.operators.promotion import CLEANING_REASON
from forecourt.operators.quality import require_unique_ids
from forecourt.plans.warehouse import Warehouse
from forecourt.session import run_concurrently
from forecourt.settings import Settings
from forecourt.sources.deliveries import DeliveredFile, Deliveries
from forecourt.sources.layers import RowCounts, Split, StoredTable, quarantine_name
from forecourt.sources.scratch import temporary_copy

Splits = dict[Entity, Split]


@dataclass(frozen=True)
class LoadResult:
    """Load status and row counts for an entity's file.

    ``status`` is ``loaded``, or the reason the table is empty: ``missing``, ``empty`` (zero bytes),
    ``no_rows`` or ``unreadable``.
    """

    entity: str
    status: str
    rows_read: int
    rows_loaded: int
    rows_rejected: int


@dataclass(frozen=True)
class PromotionResult:
    entity: str
    cleaned_rows: int
    production_rows: int
    dropped_rows: int


def _read_valid_tables(warehouse: Warehouse, splits: Splits) -> Tables:
    return {
        entity: split.kept.read(warehouse.spark) for entity, split in splits.items()
    }


def _publish_staging(
    warehouse: Warehouse, splits: Splits, settings: Settings, **metadata: str
) -> RowCounts:
    """Publish staging. In strict mode, duplicate parent ids raise before any layer is modified."""
    if settings.strict_keys:
        require_unique_ids(_read_valid_tables(warehouse, splits))
    return warehouse.staging.publish_splits(splits, **metadata)


def _stage_entity(
    warehouse: Warehouse,
    deliveries: Deliveries,
    entity: Entity,
    files: list[DeliveredFile],
    settings: Settings,
    keep_period: bool,
) -> tuple[Split, list[DeliveredFile]]:
    """Write an entity's parsed and quarantined rows; return the split and each file's final status.

    Corruption after the header is only detected when a file is read. On a read failure, each file
    is checked individually and the write is retried with the fully readable ones.
    """

    def write_staging(input_files: list[DeliveredFile]) -> Split:
        records = deliveries.read(entity, input_files, settings.multiline_csv)
        parsed = parse_records(entity, records if keep_period else records.drop(PERIOD))
        return warehouse.staging.write_split(entity.name, parsed, ERROR_DETAIL_COLUMNS)

    try:
        return write_staging(files), files
    except Exception as error:
        if not is_read_failure(error):
            raise
    checked_files = [deliveries.read_through(file) for file in files]
    return write_staging(checked_files), checked_files


def load(
    warehouse: Warehouse, deliveries: Deliveries, settings: Settings
) -> list[LoadResult]:
    """Replace the staging tables with the files for the month before ``as_of``.

    An unusable file produces an empty table. A missing folder raises an error.
    """
    files_by_name = deliveries.files(settings.period)

    def stage(entity: Entity) -> tuple[Split, LoadResult]:
        files = [files_by_name[entity.file_name]]
        split, (file,) = _stage_entity(
            warehouse, deliveries, entity, files, settings, keep_period=False
        )
        loaded = split.kept.rows
        rejected = split.rejected.rows
        status = file.problem or ("loaded" if loaded + rejected else "no_rows")
        return split, LoadResult(
            entity.name, status, loaded + rejected, loaded, rejected
        )

    staged = run_concurrently(warehouse.spark, stage, ENTITIES)
    splits = {entity: split for entity, (split, _) in staged.items()}
    _publish_staging(warehouse, splits, settings, period=settings.period)
    return [result for _, result in staged.values()]


def load_periods(
    warehouse: Warehouse,
    deliveries: Deliveries,
    periods: Sequence[str],
    settings: Settings,
    entities: Iterable[Entity] = ENTITIES,
) -> RowCounts:
    """Like ``load``, but load several periods at once and tag each row with its ``period``."""
    period_files = [deliveries.files(period) for period in periods]

    def stage(entity: Entity) -> Split:
        files = [files_by_name[entity.file_name] for files_by_name in period_files]
        split, _ = _stage_entity(
            warehouse, deliveries, entity, files, settings, keep_period=True
        )
        return split

    return _publish_staging(
        warehouse, run_concurrently(warehouse.spark, stage, entities), settings
    )


def _clean_parents(warehouse: Warehouse, staged: Tables) -> Splits:
    def write_cleaned(entity: Entity) -> Split:
        validated = cleaning.validate_parent(entity, staged[entity])
        return warehouse.cleaned.write_split(entity.name, validated)

    return run_concurrently(
        warehouse.spark, write_cleaned, [e for e in staged if e is not ORDERS]
    )


class _PromotionJob:
    """Writes the production parent tables and validates orders against them before publishing."""

    def __init__(
        self, warehouse: Warehouse, cleaned_parents: Tables, settings: Settings
    ):
        self._spark = warehouse.spark
        self._layer = warehouse.production
        self._cleaned = cleaned_parents
        self._settings = settings
        self.checks = cleaning.orphan_checks(cleaned_parents)
        self._settled = run_concurrently(self._spark, self._settle, cleaned_parents)

    def _settle(self, entity: Entity) -> Split:
        deduplicated = promotion.deduplicate_by_id(
            entity, self._cleaned[entity], self._settings
        )
        return self._layer.write_split(entity.name, deduplicated)

    def judge(self, staged_orders: DataFrame) -> DataFrame:
        deduplicated_parents = {
            entity: union_all(table.read(self._spark) for table in split)
            for entity, split in self._settled.items()
        }
        return promotion.validate_orders(
            staged_orders, deduplicated_parents, self.checks
        )

    def publish(self, validated_orders: DataFrame | None) -> RowCounts:
        """Write the orders, if provided, and the rejected parent rows, then publish the layer."""

        def finalize_split(entity: Entity) -> Split:
            if entity is ORDERS:
                columns = [
                    *get_scope_columns(validated_orders),
                    *ORDERS.production_columns,
                    REASON,
                ]
                cleaned = validated_orders.filter(isnull(CLEANING_REASON))
                return self._layer.write_split(ORDERS.name, cleaned.select(columns))
            production_table, conflicts_table = self._settled[entity]
            conflicts = conflicts_table.read(self._spark)
            rejected = promotion.get_rejected_parent_rows(
                entity, self._cleaned[entity], conflicts, self._settings
            )
            return Split(
                production_table, self._layer.write(quarantine_name(entity), rejected)
            )

        entities = (
            self._settled if validated_orders is None else [*self._settled, ORDERS]
        )
        return self._layer.publish_splits(
            run_concurrently(self._spark, finalize_split, entities)
        )


def publish_star(
    warehouse: Warehouse,
    parents: Tables,
    facts: DataFrame,
    settings: Settings,
    hot_ids: HotIds | None = None,
) -> RowCounts:
    """Replace the star schema with ``facts`` and the dimensions built from ``parents``."""
    tables = star.build_star(parents, facts, settings).tables()

    def write_table(name: str) -> StoredTable:
        partition_by = ["order_month"] if name == "fct_orders" else []
        return warehouse.star.write(name, tables[name], partition_by)

    written = run_concurrently(warehouse.spark, write_table, tables)
    row_counts = warehouse.star.publish(
        written, period=settings.period, as_of=settings.as_of
    )
    warehouse.hot_ids = hot_ids
    return row_counts


def clean(warehouse: Warehouse, staged: Tables) -> RowCounts:
    """Replace the cleaned tables, and quarantine each rejected row with the rule it failed."""
    splits = _clean_parents(warehouse, staged)
    if ORDERS in staged:
        orders = cleaning.validate_orders(
            staged[ORDERS], _read_valid_tables(warehouse, splits)
        )
        splits[ORDERS] = warehouse.cleaned.write_split(ORDERS.name, orders)
    return warehouse.cleaned.publish_splits(splits)


def promote(
    warehouse: Warehouse, staged: Tables, settings: Settings
) -> list[PromotionResult]:
    """Replace the production tables, and quarantine rows that fail promotion with a reason.

    The staged tables are cleaned first, but the cleaned layer is not persisted.
    """
    if settings.strict_keys:
        require_unique_ids(staged)
    job = _PromotionJob(warehouse, cleaning.clean_parents(staged), settings)
    row_counts = job.publish(job.judge(staged[ORDERS]) if ORDERS in staged else None)

    def build_result(entity: Entity) -> PromotionResult:
        # Non-conflicting parent duplicates are dropped without being quarantined, whereas every
        # cleaned order is either promoted or quarantined.
        promoted = row_counts[entity.name]
        quarantined = row_counts[quarantine_name(entity)]
        input_count = (
            promoted + quarantined if entity is ORDERS else job.checks[entity].rows
        )
        return PromotionResult(
            entity.name, input_count, promoted, input_count - promoted
        )

    return [build_result(entity) for entity in staged]


def build_star(
    warehouse: Warehouse, production: Tables, settings: Settings
) -> RowCounts:
    """Replace the dimension and fact tables. Fail on duplicate ids, which would inflate revenue."""
    require_unique_ids(production)
    hot_ids = find_hot_ids(production[ORDERS].filter(in_calendar(settings)), production)
    facts = build_facts(
        production[ORDERS], prune_parent_columns(production), settings, hot_ids
    )
    return publish_star(warehouse, production, facts, settings, hot_ids)


class Rebuild(ExitStack):
    """Rebuilds from staging. Call ``clean``, ``promote`` and ``build_star`` in that order.

    Run separately, each step has to join the orders to their parents. Here ``clean`` joins once for
    all three and materializes the result in scratch space until the ``with`` block exits.
    """

    def __init__(self, warehouse: Warehouse, settings: Settings):
        super().__init__()
        self._warehouse = warehouse
        self._settings = settings
        self._promotion: _PromotionJob | None = None
        self._judged: DataFrame | None = None

    def clean(self) -> RowCounts:
        warehouse = self._warehouse
        staged = self._warehouse.staging.tables()
        splits = _clean_parents(warehouse, staged)
        self._promotion = _PromotionJob(
            warehouse, _read_valid_tables(warehouse, splits), self._settings
        )
        if ORDERS in staged:
            order_columns = staged[ORDERS].columns
            validated = self._promotion.judge(staged[ORDERS])
            projected = validated.select(
                *order_columns, *PARENT_COLUMNS, CLEANING_REASON, REASON
            )
            self._judged = self.enter_context(temporary_copy(projected, "orders"))
            orders = self._judged.select(
                *order_columns, col(CLEANING_REASON).alias(REASON)
            )
            splits[ORDERS] = warehouse.cleaned.write_split(ORDERS.name, orders)
        return warehouse.cleaned.publish_splits(splits)

    def promote(self) -> RowCounts:
        return self._promotion.publish(self._judged)

    def build_star(self) -> RowCounts:
        """Replace the star schema. Parents are already deduplicated, so ids are not rechecked."""
        facts = build_facts_from_joined(
            self._judged.filter(isnull(REASON)), self._settings
        )
        parents = self._warehouse.production.tables()
        return publish_star(self._warehouse, parents, facts, self._settings)
