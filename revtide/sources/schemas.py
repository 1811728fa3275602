"""Schemas and column constraints for the raw billing tables."""

from collections.abc import Iterable

LOADED_AT = "loaded_at"

# Each table's first column is its id. Only tables with a load timestamp may have duplicate ids.
COLUMNS: dict[str, dict[str, str]] = {
    "customers": {
        "customer_id": "bigint",
        "customer_name": "string",
        "customer_email": "string",
        "customer_address": "string",
        "payment_method": "string",
        LOADED_AT: "timestamp_ntz",
    },
    "products": {
        "product_id": "bigint",
        "product_name": "string",
        "product_description": "string",
    },
    "plans": {
        "plan_id": "bigint",
        "product_id": "bigint",
        "plan_name": "string",
        "plan_price": "double",
        "recurring": "string",
    },
    "subscriptions": {
        "subscription_id": "bigint",
        "customer_id": "bigint",
        "plan_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "status": "string",
        "cancel_date": "date",
        LOADED_AT: "timestamp_ntz",
    },
    "invoices": {
        "invoice_id": "bigint",
        "subscription_id": "bigint",
        "invoice_date": "date",
        "total_due": "double",
        "invoice_status": "string",
        LOADED_AT: "timestamp_ntz",
    },
    "payments": {
        "payment_id": "bigint",
        "invoice_id": "bigint",
        "payment_date": "date",
        "amount_paid": "double",
        "payment_method": "string",
        "payment_status": "string",
        LOADED_AT: "timestamp_ntz",
    },
    "line_items": {
        "line_item_id": "bigint",
        "invoice_id": "bigint",
        "plan_id": "bigint",
        "amount": "double",
        "description": "string",
        "line_type": "string",
        LOADED_AT: "timestamp_ntz",
    },
    "discounts": {
        "discount_id": "bigint",
        "discount_code": "string",
        "discount_type": "string",
        "discount_value": "double",
        "valid_from": "date",
        "valid_to": "date",
        "product_id": "bigint",
        "plan_id": "bigint",
        "is_recurring": "boolean",
    },
    "subscription_discounts": {
        "sub_discount_id": "bigint",
        "subscription_id": "bigint",
        "discount_id": "bigint",
        "applied_date": "date",
        "expiry_date": "date",
        LOADED_AT: "timestamp_ntz",
    },
}

TABLES = tuple(COLUMNS)
LOADED_TABLES = tuple(table for table in TABLES if LOADED_AT in COLUMNS[table])

# Nullable business columns, per table.
OPTIONAL_COLUMNS = {
    "customers": ("customer_address",),
    "subscriptions": ("end_date", "cancel_date"),
    "line_items": ("plan_id",),
    "discounts": ("product_id", "plan_id"),
    "subscription_discounts": ("expiry_date",),
}

# Accepted values for each enum column.
ACCEPTED_VALUES = {
    "customers": {"payment_method": ("Credit", "Debit", "Paypal")},
    "products": {"product_name": ("Taskwend", "Huddlemoor", "Plotquill")},
    "plans": {
        "plan_name": ("Free", "Pro", "Premium"),
        "recurring": ("monthly", "yearly"),
    },
    "subscriptions": {"status": ("active", "cancelled", "upgraded", "downgraded")},
    "payments": {
        "payment_method": ("Credit", "Debit", "Paypal", "N/A"),
        "payment_status": ("success", "pending", "failed"),
    },
}


class MissingColumnError(ValueError):
    """Raised when a source is missing a column from its declared schema."""


def get_id_column(table: str) -> str:
    return next(iter(COLUMNS[table]))


def get_schema_ddl(table: str) -> str:
    """Return the declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def get_non_nullable_columns(table: str) -> list[str]:
    """Return the business columns that must not be null."""
    nullable_columns = (LOADED_AT, *OPTIONAL_COLUMNS.get(table, ()))
    return [name for name in COLUMNS[table] if name not in nullable_columns]


def require_columns(table: str, actual_columns: Iterable[str]) -> None:
    """Raise if a declared column is missing, since Spark would otherwise fill it with nulls."""
    present = {name.lower() for name in actual_columns}
    if missing := [name for name in COLUMNS[table] if name not in present]:
        raise MissingColumnError(
            f"source {table} lacks the columns: {', '.join(missing)}"
        )
