"""Small test datasets. All names, license plates and corrupted values are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.entities import (
    CUSTOMERS,
    ENTITIES,
    FUEL,
    ORDERS,
    PRODUCTS,
    TRAILERS,
    Entity,
)
from forecourt.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PARSERS = {"bigint": int, "int": int, "string": str, "date": date.fromisoformat}

# A dataset small enough to verify by hand, in which every rule filters out at least one row.
SAMPLE = {
    CUSTOMERS: """\
1,Ada,Nowak,active
2,Ben,Kowal,inactive
3,Cy,Lis,blocked
4,Ada,Nowak,active
5,,Mazur,active
6,Eve,Sowa,
7,Flo,,active
""",
    FUEL: """\
1,PB95,10,650,2025-06-01
2,diesel,20,700,2025-06-02
3,LPG,30,300,2025-06-03
4,PB98,,720,2025-06-04
5,PB98,5,720,
6,,5,720,2025-06-05
7,LPG,5,,2025-06-05
""",
    TRAILERS: """\
1,007,available,,
2,12 ABC,rented,2025-06-01,2025-06-03
3,,in_service,,
4,44,rented,2025-06-09,2025-06-02
5,55,reserved,2025-07-01,
6,66,,,
7,77,rented,2025-06-05,2025-06-05
8,88,available,2025-06-09,2025-06-02
""",
    PRODUCTS: """\
1,engine oil,5,4000
2,chips,0,500
3,lighter,-1,300
4,chocolate,3,0
5,ice scraper,,
""",
    ORDERS: """\
1,completed,2025-06-01,1,,,1
2,completed,2025-06-01,1,1,1,2
3,completed,2025-06-07,1,,2,3
4,completed,2025-06-08,2,3,,3
5,completed,2025-06-14,2,,5,2
6,completed,2025-06-15,2,,2,3
7,completed,2025-06-21,3,7,,1
8,completed,2025-06-22,3,,,5
9,completed,2025-06-30,4,,,1
10,canceled,2025-06-10,1,,,2
11,completed,2025-01-30,1,,,1
12,completed,2025-01-29,6,,,1
13,completed,2025-06-05,5,,,1
14,completed,2025-06-05,1,,,4
15,completed,2025-06-05,1,4,,1
16,completed,2025-06-05,1,,3,1
17,completed,2025-06-05,,,,1
18,completed,2025-06-05,1,2,,1
19,completed,2022-07-29,1,,,1
20,completed,,1,,,1
21,paid,2022-07-30,6,,,3
22,completed,2025-06-22,3,,,5
23,completed,2025-06-30,4,,,5
24,completed,2025-05-31,6,,,5
""",
}


def sample_csv(entity: Entity) -> str:
    return ",".join(entity.columns) + "\n" + SAMPLE[entity]


def sample_rows(entity: Entity) -> list[tuple]:
    parsers = [_PARSERS[dtype] for dtype in entity.types.values()]
    return [
        tuple(parse(text) if text else None for parse, text in zip(parsers, fields))
        for fields in csv.reader(io.StringIO(SAMPLE[entity]))
    ]


def write_delivery(root: Path, period: str, **overrides: str | bytes | None) -> None:
    """Write the five sample files to a period directory; overrides replace a file or omit it (None)."""
    (root / period).mkdir(parents=True, exist_ok=True)
    for entity in ENTITIES:
        content = overrides.get(entity.name, sample_csv(entity))
        if content is not None:
            data = content if isinstance(content, bytes) else content.encode()
            (root / period / entity.file_name).write_bytes(data)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def staged_rows(entity: Entity, rows: list[tuple]) -> list[tuple]:
    """Append staging metadata to entity rows. Orders get arrival timestamps around 1 June 2025."""
    if entity is not ORDERS:
        return [(*row, entity.file_name) for row in rows]
    start = datetime(2025, 5, 29)
    return [
        (*row, entity.file_name, start + timedelta(days=n % 5))
        for n, row in enumerate(rows)
    ]


def write_tables(
    data_dir: Path,
    rows_by_entity: dict[Entity, list[tuple]],
    files: dict[str, str] | None = None,
    order_files: int = 1,
) -> str:
    """Write all input tables from entity rows and delivery file contents."""
    tables = {
        f"stg_{e.name}": staged_rows(e, rows_by_entity.get(e, [])) for e in ENTITIES
    }
    tables |= {"delivery_files": [], "delivery_lines": [], "view_scripts": []}
    for file_index, (path, text) in enumerate((files or {}).items()):
        header, *lines = text.removesuffix("\n").split("\n") if text else [None]
        arrived_at = datetime(2024, 2, 29, 3) + timedelta(days=40 * (file_index // 5))
        tables["delivery_files"].append((path, header, arrived_at))
        first_id = 3 * len(tables["delivery_lines"])
        tables["delivery_lines"] += [
            (first_id + 3 * n, path, line) for n, line in enumerate(lines)
        ]
    if order_files > 1:
        orders = tables.pop("stg_orders")
        for file_index in range(order_files):
            path = data_dir / "stg_orders.parquet" / f"{file_index}.parquet"
            write_rows(path, "stg_orders", orders[file_index::order_files])
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_sample(data_dir: Path) -> str:
    return write_tables(
        data_dir,
        {entity: sample_rows(entity) for entity in ENTITIES},
        {f"2025_06/{entity.file_name}": sample_csv(entity) for entity in ENTITIES},
    )


def write_empty(data_dir: Path) -> str:
    """Write empty staging tables and three deliveries, each with only a zero-byte orders file."""
    return write_tables(
        data_dir, {}, {f"2025_0{month}/orders.csv": "" for month in (4, 5, 6)}
    )


# Keep cardinality low so that ties, duplicate names and boundary values are common.
_BOUNDARY_DAYS = """1970-01-01 2022-07-29 2022-07-30 2024-02-29 2024-06-22 2024-12-31 2025-01-01
2025-01-29 2025-01-30 2025-05-02 2025-05-03 2025-06-01 2025-06-07 2025-06-08 2025-06-09 2025-06-21
2025-06-22 2025-06-30 2025-07-30 2025-07-31 2026-07-30 2026-07-31 2099-01-01"""
_DAYS = [None, *map(date.fromisoformat, _BOUNDARY_DAYS.split())]
_EDGE_CASE_VALUES = {
    "first_name": [
        "Ada",
        "Ada",
        "ada",
        " Ada",
        "",
        'Bo "B"',
        "Zoë",
        "Zoë",
        "Ｚ",
        "😀",
    ],
    "last_name": [
        "Lis",
        "Lis",
        "Lis ",
        "Lis, jr",
        "Lis\\",
        "Two\nLines",
        "Cr\r\nLf",
        "#1",
        None,
    ],
    "customer_status": ["active", "active", "blocked", "inactive", "Active ", "", None],
    "fuel_type": [
        "PB95",
        "PB95",
        "PB95",
        "diesel",
        "diesel",
        "LPG",
        " lpg",
        "PB 98",
        None,
    ],
    "amount": [10, 10, 10, 20, 20, 33, 0, -10, 9_999_999, None],
    "fuel_price": [500, 500, 500, 600, 601, 400, 399, 0, -500, 6500, None],
    "registry_number": [
        *["7", "7", "007", "000", "0" * 30 + "5", "2147483647", None, None],
        *["2147483648", "12 ABC", "-1", "+1", " 1", "12\n", "١٢", ""],
    ],
    "trailer_status": ["available", "available", "rented", "reserved", "Rented", None],
    "product_type": [
        "engine oil",
        "car bulb",
        "car bulb ",
        "chips",
        'wiper 20", rear',
        None,
    ],
    "quantity": [5, 5, 7, 0, 2_000_000_000, -1, None],
    "price": [500, 500, 250, 4000, 4000, 0, None],
    "order_status": [
        *["completed"] * 7,
        "canceled",
        "paid",
        "Completed",
        "completed ",
        None,
    ],
}
_UNPARSEABLE_VALUES = [
    "n/a",
    "1e3",
    "7 7",
    "12.5",
    " ",
    "9" * 20,
    "2025-06-31",
    "2025-6-1",
    "0000-01-01",
]


def _generate_edge_case_rows(
    rng: random.Random, null_id_entities: set[Entity]
) -> dict[Entity, list[tuple]]:
    sizes = {CUSTOMERS: 30, FUEL: 90, TRAILERS: 40, PRODUCTS: 16, ORDERS: 700}

    def generate_value(entity: Entity, column: str) -> object:
        if column.endswith("_date"):
            return rng.choice(_DAYS)
        if not column.endswith("_id"):
            return rng.choice(_EDGE_CASE_VALUES[column])
        parent = next(e for e in ENTITIES if e.id == column)
        is_null = rng.random() < (0.03 if parent.required else 0.6)
        return None if is_null else rng.randint(-2, sizes[parent])

    tables = {}
    for entity, size in sizes.items():
        ids = [*range(-2, size - 1), *rng.choices(range(size), k=size // 10)]
        ids += [None] * (size // 10) * (entity in null_id_entities)
        rows = [
            (key, *[generate_value(entity, column) for column in entity.columns[1:]])
            for key in ids
        ]
        tables[entity] = rows + rng.choices(rows, k=size // 5)
        rng.shuffle(tables[entity])
    # A duplicate key whose registry numbers are equal as integers but differ as strings.
    tables[TRAILERS] += [
        (sizes[TRAILERS], plate, "available", None, None) for plate in ("9", "09")
    ]
    return tables


def _generate_edge_case_csv(
    rng: random.Random, entity: Entity, rows: list[tuple]
) -> str:
    header = rng.sample([*entity.columns, "remark"], k=len(entity.columns) + 1)
    buffer = io.StringIO()
    for record in [
        dict(zip(header, header)),
        *(dict(zip(entity.columns, row)) for row in rows),
    ]:
        fields = [
            "" if record.get(name) is None else str(record[name]) for name in header
        ]
        fields = [field.replace("\r", "").replace("\n", " ") for field in fields]
        quoting = csv.QUOTE_MINIMAL
        match rng.randrange(40) if buffer.tell() else None:
            case 0:
                fields[rng.randrange(len(fields))] = rng.choice(_UNPARSEABLE_VALUES)
            case 1:
                fields = [
                    f" +{field} " if field.isdigit() else field for field in fields
                ]
            case 2:
                fields = fields[:-2]
            case 3:
                fields += ["", "surplus"]
            case 4:
                quoting = csv.QUOTE_ALL
            case 5:
                buffer.write(rng.choice(["\n", "   \n", ",".join(header) + "\n"]))
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(fields)
    return buffer.getvalue()


# One valid order and the parent rows it references.
_DUPLICATED_ROWS = {
    CUSTOMERS: (500, "Fleet", "Account", "active"),
    FUEL: (500, "diesel", 9_999_999, 7000, date(2025, 6, 2)),
    TRAILERS: (500, "500", "available", None, None),
    PRODUCTS: (500, "chips", 9, 300),
    ORDERS: (5000, "completed", date(2025, 6, 2), 500, 500, 500, 500),
}


def write_edge_cases(data_dir: Path, seed: int = 1, skewed: bool = False) -> str:
    """Write random edge-case tables and deliveries. If ``skewed``, one repeated row is a third of each."""
    rng = random.Random(seed)

    def generate_tables(null_id_entities: set[Entity]) -> dict[Entity, list[tuple]]:
        tables = _generate_edge_case_rows(rng, null_id_entities)
        if skewed:
            for entity, rows in tables.items():
                rows += [_DUPLICATED_ROWS[entity]] * (len(rows) // 2)
        return tables

    files = {}
    for period in ("2025_03", "2025_04", "2025_05", "2025_06"):
        tables = generate_tables(set(rng.sample(ENTITIES, k=2)))
        files |= {
            f"{period}/{e.file_name}": _generate_edge_case_csv(rng, e, tables[e])
            for e in ENTITIES
        }
    files["2025_03/customers.csv"] = "customer_id,First_Name\n"
    files["2025_04/trailers.csv"] = ""
    files["2025_05/Products.csv"] = files.pop("2025_05/products.csv")
    files["2025_05/notes [draft] 100%.txt"] = "first\nsecond\n\nthird\n"
    files["2025_07/fuel.csv"] = "\n1,PB95,10,650,2025-07-01\n"
    files["2025_13/orders.csv"] = sample_csv(ORDERS)
    return write_tables(
        data_dir, generate_tables({ORDERS, rng.choice(ENTITIES)}), files
    )
