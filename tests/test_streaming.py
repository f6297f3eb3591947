"""Batching, late rows, stops and replays never change a stream's result."""

import os
import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.entities import CUSTOMERS, FUEL, ORDERS, PRODUCTS, TRAILERS
from forecourt.queries import streams
from forecourt.queries.equivalent_sql import equivalent_sql
from forecourt.queries.inputs import StagedWarehouse
from forecourt.sources.files import FileSystem
from forecourt.sources.tables import create_local_df, stream_staged
from forecourt.streaming.facts import FactLoad
from forecourt.streaming.totals import CustomerSpend
from tests.samples import staged_rows, write_rows, write_tables
from tests.support import SETTINGS, assert_matches_sql, rows

NUM_BATCHES = 3

JOBS = [
    (streams.stream_fact_load, "stream_fact_load"),
    (streams.stream_fuel_revenue, "stream_fuel_revenue"),
    (streams.stream_weekly_revenue, "top_weeks_revenue"),
    (streams.stream_customer_spend, "stream_customer_spend"),
    (streams.stream_order_dedup, "stream_order_dedup"),
    (streams.stream_order_fuel_match, "stream_order_fuel_match"),
]


class IncrementalSource:
    """A copy of the input tables in which the streamed ones grow by instalments."""

    def __init__(self, source: str, folder: Path, job):
        self.source, self.folder = Path(source), folder
        self.streamed = (
            [ORDERS, FUEL] if job is streams.stream_order_fuel_match else [ORDERS]
        )
        folder.mkdir()
        for entity in {CUSTOMERS, FUEL, TRAILERS, PRODUCTS} - set(self.streamed):
            shutil.copy(self.source / f"stg_{entity.name}.parquet", folder)

    def send(self, instalment: int) -> str:
        for entity in self.streamed:
            name = f"stg_{entity.name}.parquet"
            table = pq.read_table(self.source / name)
            file = self.folder / name / f"{instalment}.parquet"
            file.parent.mkdir(exist_ok=True)
            pq.write_table(
                table.take(list(range(instalment, len(table), NUM_BATCHES))), file
            )
            # Each file is dated a month before the last, as when old files are copied in.
            stamp = 1_750_000_000 - instalment * 30 * 86_400
            os.utime(file, (stamp, stamp))
        return str(self.folder)


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_restarts_and_a_replayed_batch(
    spark, awkward_dir, tmp_path, monkeypatch, job, sql
):
    feed = IncrementalSource(awkward_dir, tmp_path / "feed", job)
    out_dir = str(tmp_path / "out")
    job(spark, feed.send(0), out_dir=out_dir)

    # Every table commits by renaming a file or folder.
    rename = FileSystem.rename

    def commit_and_die(*arguments):
        rename(*arguments)
        raise OSError("made-up stop between the table's commit and the checkpoint's")

    data_dir = feed.send(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(FileSystem, "rename", commit_and_die)
        job(spark, data_dir, out_dir=out_dir)

    job(spark, feed.send(2), out_dir=out_dir)
    without_news = job(spark, data_dir, out_dir=out_dir)
    assert_matches_sql(without_news, awkward_dir, equivalent_sql(sql))


def test_many_small_batches_give_the_same_totals(spark, data_root, tmp_path):
    source = data_root / "sf0.001"
    orders = pq.read_table(source / "stg_orders.parquet").sort_by("received_at")
    (tmp_path / "stg_orders.parquet").mkdir()
    for first in range(0, len(orders), 1000):
        pq.write_table(
            orders.slice(first, 1000), tmp_path / f"stg_orders.parquet/{first}.parquet"
        )
    job = CustomerSpend(
        stream_staged(spark, str(tmp_path), ORDERS, files_per_batch=1),
        StagedWarehouse(spark, str(source)).store_parents(),
        SETTINGS,
        str(tmp_path / "out"),
    )
    assert_matches_sql(
        job.catch_up().read(), source, equivalent_sql("stream_customer_spend")
    )
    assert job.table.folder.current().notes["batch"] >= 3


def test_orders_without_a_fact_are_quarantined_with_a_reason(
    spark, sample_dir, tmp_path
):
    orders = stream_staged(spark, sample_dir, ORDERS, files_per_batch=1)
    load = FactLoad(
        orders, StagedWarehouse(spark, sample_dir).parents, SETTINGS, str(tmp_path)
    )
    load.catch_up()
    assert load.facts().count() == 16
    assert rows(load.quarantine(), "order_id", "reason") == [
        (13, "missing_customer"),
        (14, "missing_fuel"),
        (15, "missing_trailer"),
        (16, "missing_product"),
        (17, "missing_customer"),
        (18, "missing_trailer"),
        (19, "outside_calendar"),
        (20, "outside_calendar"),
    ]


def count_parquet_rows(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def test_a_small_batch_of_spend_writes_little_however_many_customers_there_are(
    spark, tmp_path
):
    ids, day = range(5000), date(2025, 6, 1)
    parents = {
        CUSTOMERS: [(n, "Made", "Up", None) for n in ids],
        FUEL: [(1, "LPG", 1, 100, None)],
    }
    data_dir = write_tables(tmp_path / "in", parents)
    out_dir = tmp_path / "out"
    stream = stream_staged(spark, data_dir, ORDERS)
    stored = StagedWarehouse(spark, data_dir).store_parents()
    job = CustomerSpend(stream, stored, SETTINGS, str(out_dir))
    for batch, buyers in enumerate([ids, *[ids[::1000]] * 4]):
        orders = [(n, "completed", day, n, None, None, 1) for n in buyers]
        job.add_batch(create_local_df(spark, orders, ORDERS.schema()), batch)
    assert count_parquet_rows(out_dir) <= len(ids) + 4 * 2 * 5
    assert rows(job.read().groupBy("total_spend").count()) == [(1, 4995), (5, 5)]


def test_a_day_of_orders_reads_only_the_nearby_weeks_of_sales(spark, tmp_path):
    first = date(2025, 1, 1)

    def send(entity, name: str, records: list[tuple]) -> None:
        table = f"stg_{entity.name}"
        write_rows(
            tmp_path / f"{table}.parquet" / name, table, staged_rows(entity, records)
        )

    def pairs() -> list[tuple]:
        job = streams.stream_order_fuel_match(
            spark, str(tmp_path), out_dir=str(tmp_path / "out")
        )
        return rows(job, "order_id", "fuel_id")

    send(
        FUEL,
        "0.parquet",
        [(n, "LPG", 1, 100, first + timedelta(days=n)) for n in range(140)],
    )
    send(ORDERS, "0.parquet", [])
    assert pairs() == []
    # Made-up damage to all logged weeks but three fails any scan that opens them.
    for file in (tmp_path / "out").rglob("week=*/*.parquet"):
        if all(
            abs(n - 70) > 7 for n in pq.ParquetFile(file).read()["fuel_id"].to_pylist()
        ):
            file.write_bytes(b"damaged")
    send(
        ORDERS,
        "1.parquet",
        [(9, "paid", first + timedelta(days=70), 1, None, None, 65)],
    )
    assert pairs() == [(9, 65)]
