"""End-to-end monthly refresh, run once or incrementally as deliveries arrive."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, substring_index, when

from forecourt.entities import ENTITIES, ORDERS
from forecourt.functions.money import TOTAL_TYPE, total
from forecourt.periods import is_period
from forecourt.plans.refresh import refresh
from forecourt.plans.warehouse import Warehouse
from forecourt.queries.inputs import DEFAULT_SETTINGS, open_deliveries, open_warehouse
from forecourt.settings import Settings
from forecourt.sources.deliveries import Deliveries
from forecourt.sources.files import FileSystem, safe_join_path
from forecourt.sources.scratch import scratch_folder
from forecourt.sources.tables import read_table, create_local_df
from forecourt.streaming.deliveries import DeliveryWatcher


def _get_table_row_counts(
    warehouse: Warehouse, period: str
) -> list[tuple[str, str, int | None]]:
    """Return the layer, name and row count of every table, as recorded at write time."""
    counts = []
    layers = {
        "staging": warehouse.staging,
        "cleaned": warehouse.cleaned,
        "production": warehouse.production,
    }
    for name, layer in layers.items():
        tables = layer.stored()
        counts += [(name, entity.name, tables[entity.name].rows) for entity in ENTITIES]
    counts += [
        ("star", name, table.rows) for name, table in warehouse.star.stored().items()
    ]
    for entity in ENTITIES:
        # An archive failure does not abort the refresh, so the period may be missing.
        archived = warehouse.archive.contents(entity).get(period)
        counts.append(("archive", entity.name, archived.rows if archived else None))
    extracts = warehouse.extracts.current().entries
    return counts + [
        ("extract", name, entry["row_count"]) for name, entry in extracts.items()
    ]


def _read_facts(warehouse: Warehouse) -> DataFrame:
    return warehouse.star.stored()["fct_orders"].read(warehouse.spark)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the warehouse from last month's delivery.

    Return the row count of each table written, plus the total cost for the fact table.
    """
    warehouse = open_warehouse(spark, out_dir)
    refresh(warehouse, open_deliveries(spark, data_dir, [settings.period]), settings)
    counts_df = create_local_df(
        spark,
        _get_table_row_counts(warehouse, settings.period),
        "layer string, table_name string, row_count bigint",
    )
    revenue = _read_facts(warehouse).agg(total("total_cost")).scalar()
    return counts_df.withColumn(
        "total_cost", when(col("table_name") == "fct_orders", revenue)
    )


def _arrival_batches(files_df: DataFrame) -> Iterator[list[str]]:
    """Yield batches of paths in arrival order, starting a new batch at each out-of-order period.

    A period's orders file is treated as arriving after its other files.
    """
    folder = substring_index("file_path", "/", 1)
    is_orders = col("file_path") == concat(folder, lit(f"/{ORDERS.file_name}"))
    last_arrival = F.max("arrived_at").over(Window.partitionBy(folder))
    effective_arrival = when(is_orders, last_arrival).otherwise(col("arrived_at"))
    file_rows = files_df.select(
        effective_arrival, is_orders, folder, "file_path"
    ).collect()
    batch, previous_period = [], ""
    for _, completes_period, period, path in sorted(file_rows):
        if completes_period and is_period(period):
            if period < previous_period:
                yield batch
                batch = []
            previous_period = period
        batch.append(path)
    yield batch


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay files through a watcher in arrival order and summarize each ready period's load.

    Failed periods are included, with zero archived orders.
    """
    warehouse = open_warehouse(spark, out_dir)
    fs = FileSystem(spark)
    source_dir = open_deliveries(spark, data_dir).root
    inbox_dir = scratch_folder(spark, "inbox")
    watcher = DeliveryWatcher(warehouse, Deliveries(spark, inbox_dir), settings)
    for batch in _arrival_batches(read_table(spark, data_dir, "delivery_files")):
        for path in batch:
            fs.rename(safe_join_path(source_dir, path), safe_join_path(inbox_dir, path))
        watcher.catch_up()

    current_period = warehouse.current_period()
    archived = warehouse.archive.contents(ORDERS)

    def summarize_period(period: str) -> tuple:
        totals = (None, None)
        if period == current_period:
            totals = _read_facts(warehouse).agg(count("*"), total("total_cost")).first()
        order_count = archived[period].rows if period in archived else 0
        return period, order_count, period == current_period, *totals

    return create_local_df(
        spark,
        map(summarize_period, sorted(watcher.outcomes())),
        "period string, archived_orders bigint, is_current boolean,"
        f" fact_rows bigint, total_cost {TOTAL_TYPE}",
    )
