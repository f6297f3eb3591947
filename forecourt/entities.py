"""The five source entities: their schemas and the foreign keys from orders to the other four."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

PERIOD = "period"

# Known values of each categorical column. These are not enforced during cleaning.
DOMAINS = {
    "customer_status": ("active", "inactive", "blocked"),
    "fuel_type": ("PB95", "diesel", "PB98", "LPG"),
    "trailer_status": ("available", "rented", "in_service", "reserved"),
    "order_status": ("placed", "paid", "in_progress", "completed", "canceled"),
}


@dataclass(frozen=True, eq=False)
class Entity:
    """Definition of a source table.

    Attributes:
        name: Table name, which is also its file name without ``.csv``.
        types: Ordered mapping of business columns to SQL types, with the id column first.
        required: Whether every order must reference a row in this table.
        staging_only: Business columns excluded from the production table.
    """

    name: str
    types: Mapping[str, str]
    required: bool = False
    staging_only: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id(self) -> str:
        return self.columns[0]

    @property
    def role(self) -> str:
        """The entity's role in an order: ``customer``, ``fuel``, ``trailer`` or ``product``."""
        return self.id.removesuffix("_id")

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def production_columns(self) -> list[str]:
        return [column for column in self.types if column not in self.staging_only]

    def schema(self, columns: list[str] | None = None) -> str:
        """Return the DDL schema for ``columns``, defaulting to all business columns."""
        return ", ".join(
            f"{column} {self.types[column]}" for column in columns or self.types
        )


CUSTOMERS = Entity(
    "customers",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "customer_status": "string",
    },
    required=True,
)
FUEL = Entity(
    "fuel",
    {
        "fuel_id": "bigint",
        "fuel_type": "string",
        "amount": "int",
        "fuel_price": "int",
        "transaction_date": "date",
    },
    required=True,
    staging_only=("transaction_date",),
)
TRAILERS = Entity(
    "trailers",
    {
        "trailer_id": "bigint",
        "registry_number": "string",
        "trailer_status": "string",
        "start_date": "date",
        "end_date": "date",
    },
)
PRODUCTS = Entity(
    "products",
    {
        "product_id": "bigint",
        "product_type": "string",
        "quantity": "int",
        "price": "int",
    },
)
ORDERS = Entity(
    "orders",
    {
        "order_id": "bigint",
        "order_status": "string",
        "order_date": "date",
        "customer_id": "bigint",
        "trailer_id": "bigint",
        "product_id": "bigint",
        "fuel_id": "bigint",
    },
)

PARENTS = (CUSTOMERS, FUEL, TRAILERS, PRODUCTS)
ENTITIES = (*PARENTS, ORDERS)

Tables = Mapping[Entity, DataFrame]


def get_scope_columns(df: DataFrame) -> list[str]:
    """Return the columns that scope id uniqueness.

    Ids restart in every delivery. A table spanning multiple deliveries has a ``period`` column,
    and all id constraints then apply per period.
    """
    return [PERIOD] if PERIOD in df.columns else []
