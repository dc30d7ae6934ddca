"""Schemas of the rental tables: the column names and data types exposed to jobs."""

_RENTAL = {
    "rental_id": "bigint",
    "rental_date": "timestamp_ntz",
    "inventory_id": "bigint",
    "customer_id": "bigint",
    "return_date": "timestamp_ntz",
    "staff_id": "bigint",
}

COLUMN_TYPES: dict[str, dict[str, str]] = {
    "film": {
        "film_id": "bigint",
        "title": "string",
        "description": "string",
        "release_year": "int",
        "rental_duration": "int",
        "rental_rate": "decimal(4,2)",
        "length": "int",
        "replacement_cost": "decimal(5,2)",
        "rating": "string",
    },
    "category": {"category_id": "bigint", "name": "string"},
    "film_category": {"film_id": "bigint", "category_id": "bigint"},
    "actor": {"actor_id": "bigint", "first_name": "string", "last_name": "string"},
    "film_actor": {"actor_id": "bigint", "film_id": "bigint"},
    "inventory": {"inventory_id": "bigint", "film_id": "bigint", "store_id": "bigint"},
    "rental_customer": {
        "customer_id": "bigint",
        "store_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "account_type": "string",
        "create_date": "date",
    },
    "staff": {
        "staff_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "store_id": "bigint",
    },
    "rental": _RENTAL,
    "payment": {
        "payment_id": "bigint",
        "customer_id": "bigint",
        "staff_id": "bigint",
        "rental_id": "bigint",
        "amount": "decimal(12,2)",
        "payment_date": "timestamp_ntz",
        "recorded_at": "timestamp_ntz",
    },
    "rental_change": {
        "change_id": "bigint",
        "op": "string",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **_RENTAL,
    },
    "payment_import": {
        "line_id": "bigint",
        "file_name": "string",
        "raw_line": "string",
    },
}

# Minimum set of source columns required by the fourteen standard reports.
REPORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "film": ("film_id", "title", "rental_rate", "length", "rating"),
    "category": ("category_id", "name"),
    "film_category": ("film_id", "category_id"),
    "inventory": ("inventory_id", "film_id"),
    "rental": ("rental_id", "inventory_id"),
    "payment": ("customer_id", "rental_id", "amount"),
    "rental_customer": ("customer_id", "first_name", "last_name", "email"),
    "actor": ("first_name", "last_name"),
    "staff": ("first_name", "last_name"),
}


def table_schema(table: str, *columns: str) -> str:
    """Return a table's schema as a DDL string, limited to `columns` if given."""
    types = COLUMN_TYPES[table]
    return ", ".join(f"{column} {types[column]}" for column in columns or types)
