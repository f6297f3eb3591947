"""Round-trip tests for the CSV readers and writers, using synthetic names with special characters."""

import csv
import io
import itertools
from pathlib import Path

import pytest

from forecourt.entities import CUSTOMERS
from forecourt.sources.csv_format import read_csv, write_csv
from forecourt.sources.deliveries import Deliveries
from forecourt.sources.tables import create_local_df
from tests.samples import write_delivery
from tests.support import to_multiset

SPECIAL_CHARACTERS = "a \t\"\\,'#\0\x0b\x85\u2028\ufeff😀"
LINE_BREAKS = "\r\n"

COLUMNS = ["first_name", "customer_id", "last_name"]


def records(alphabet: str) -> list[tuple[str, str, str]]:
    """Generate records with every string of one to three characters as the first and last field."""
    values = (
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=n)
    )
    return [(value, str(index), value) for index, value in enumerate(values)]


def assert_same_rows(actual, expected) -> None:
    extra = list(to_multiset(actual) - to_multiset(expected))
    missing = list(to_multiset(expected) - to_multiset(actual))
    assert (
        not extra and not missing
    ), f"{len(missing)} lacking: {missing[:5]}, got {extra[:5]}"


@pytest.mark.parametrize(
    "quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL], ids=["minimal", "all"]
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
@pytest.mark.parametrize("multiline", [False, True])
def test_delivery_reader_preserves_special_characters(
    spark, tmp_path, quoting, line_end, multiline
):
    input_rows = records(SPECIAL_CHARACTERS + LINE_BREAKS * multiline)
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
        [COLUMNS, *input_rows]
    )
    write_delivery(tmp_path, "2025_06", customers=buffer.getvalue())
    deliveries = Deliveries(spark, str(tmp_path))
    file = deliveries.files("2025_06")[CUSTOMERS.file_name]
    actual = deliveries.read(CUSTOMERS, [file], multiline).select(COLUMNS).collect()
    # The file's line terminator is normalized to LF, even inside quoted fields.
    assert_same_rows(
        actual, [[field.replace(line_end, "\n") for field in row] for row in input_rows]
    )


def test_written_csv_round_trips_through_spark_and_stdlib_readers(spark, tmp_path):
    input_rows = records(SPECIAL_CHARACTERS + LINE_BREAKS)
    path = str(tmp_path / "out")
    schema = ", ".join(f"{column} string" for column in COLUMNS)
    write_csv(create_local_df(spark, input_rows, schema), path)
    assert_same_rows(read_csv(spark, [path], schema).collect(), input_rows)

    stdlib_rows = []
    for file in Path(path).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as stream:
            stdlib_rows += list(csv.reader(stream))[1:]
    assert_same_rows(stdlib_rows, input_rows)
