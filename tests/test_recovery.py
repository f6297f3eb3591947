"""Test restoring an archived month and vacuuming storage. All data corruption is synthetic."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from forecourt import cli
from forecourt.entities import CUSTOMERS, ENTITIES, TRAILERS
from forecourt.errors import RefreshFailedError
from forecourt.plans.backfill import backfill
from forecourt.plans.export import read_extract
from forecourt.plans.refresh import refresh
from forecourt.plans.restore import restore
from forecourt.plans.storage import vacuum
from forecourt.sources.deliveries import Deliveries
from forecourt.sources.files import FileSystem
from forecourt.sources.layers import Layer
from forecourt.sources.tables import create_local_df
from tests.samples import write_delivery
from tests.support import SETTINGS, rows

ARCHIVED_CSV = {
    "customers": '1," Ada ""A""",Lis\\,,2025-05-01\n',
    "fuel": "1,LPG,10,300,2025-05-01\n",
    "trailers": "1,7,available,,,2025-05-01\n",
    "products": "",
    "orders": "1,completed,2022-05-01,1,1,,1,2025-05-01\n",
}


def archive_april(warehouse, **overrides: str | None) -> None:
    """Write April 2025 as plain CSV files to simulate a legacy archive from another application."""
    for entity in ENTITIES:
        if (lines := (ARCHIVED_CSV | overrides)[entity.name]) is not None:
            table_dir = Path(
                warehouse.root, "archive/current/2025_04", entity.file_name
            )
            table_dir.mkdir(parents=True)
            header = ",".join([*entity.production_columns, "load_date"])
            (table_dir / "part-0.csv").write_text(f"{header}\n{lines}")


def contents(directory: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


def test_restore_replaces_newer_month_without_modifying_archive(
    spark, warehouse, tmp_path
):
    write_delivery(tmp_path, "2025_06")
    refresh(warehouse, Deliveries(spark, str(tmp_path)), SETTINGS)
    archive_april(warehouse)
    archive_before = contents(Path(warehouse.root, "archive"))
    assert cli.main(["restore", warehouse.root, "2025_04"]) == cli.SUCCEEDED
    assert warehouse.current_period() == "2025_04"
    assert rows(warehouse.production.tables()[TRAILERS], "registry_number") == [(7,)]
    assert rows(read_extract(warehouse, "top_spenders")) == [(' Ada "A" Lis\\', 80)]
    assert contents(Path(warehouse.root, "archive")) == archive_before


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        ({"products": None}, "has no products"),
        ({"fuel": "1,LPG,ten,300,2025-05-01\n"}, "verify"),
        ({"fuel": ARCHIVED_CSV["fuel"] * 2}, "fuel holds id 1 on 2 rows"),
        ({"trailers": ""}, "missing_trailer"),
    ],
    ids=["missing", "unreadable", "repeated id", "orphan"],
)
def test_corrupt_archive_aborts_restore_before_writing_data(warehouse, damage, message):
    archive_april(warehouse, **damage)
    with pytest.raises(RefreshFailedError, match=message):
        restore(warehouse, "2025_04", SETTINGS)
    assert sorted(path.name for path in Path(warehouse.root).iterdir()) == [
        "archive",
        "reports",
    ]


def test_vacuum_preserves_current_in_progress_and_external_tables(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "odd [name] 100%"))
    superseded, orphaned = (layer.write("numbers", spark.range(n)) for n in (1, 2))
    external_path = shutil.copytree(
        superseded.path, superseded.path.replace("numbers", "theirs")
    )
    layer.publish({"numbers": superseded})
    layer.publish({"numbers": (current := layer.write("numbers", spark.range(3)))})
    in_progress = layer.write("numbers", spark.range(4))

    freed = vacuum(spark, str(tmp_path))
    assert freed.keys() == {f"file:{table.path}" for table in (superseded, orphaned)}
    assert all(freed.values()) and vacuum(spark, str(tmp_path)) == {}
    remaining_paths = {str(path) for path in Path(current.path).parent.iterdir()}
    assert remaining_paths == {current.path, in_progress.path, external_path}
    with pytest.raises(ValueError):
        FileSystem(spark).remove_own_folder(f"file:{external_path}")


def test_externally_archived_table_is_superseded_but_not_vacuumed(spark, warehouse):
    archive_april(warehouse)
    for name in ("Second", "Third"):
        customers = create_local_df(
            spark, [(1, name, "Edition", None)], CUSTOMERS.schema()
        )
        warehouse.archive.save({CUSTOMERS: customers}, {"2025_04": date(2025, 5, 1)})
    vacuum(spark, warehouse.root)
    (retained_path,) = warehouse.superseded()
    assert "Ada" in Path(retained_path.removeprefix("file:"), "part-0.csv").read_text()
    assert rows(warehouse.archive.read(CUSTOMERS), "first_name") == [("Third",)]


def test_vacuum_removes_superseded_backfill(spark, warehouse, tmp_path):
    write_delivery(tmp_path, "2025_06")
    deliveries = Deliveries(spark, str(tmp_path))
    runs = [
        backfill(warehouse, deliveries, SETTINGS, entities=[CUSTOMERS])
        for _ in range(2)
    ]
    vacuum(spark, warehouse.root)
    assert [Path(run.root).exists() for run in runs] == [False, True]
    assert runs[1].cleaned.quarantine(CUSTOMERS).count() == 2
