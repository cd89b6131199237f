"""Input and output table schemas, declared as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

MONEY_TYPE = "decimal(18,2)"
FLOW_AMOUNT_TYPE = "decimal(20,2)"
ENTRY_AMOUNT_TYPE = "decimal(24,4)"
MONEY_TOTAL_TYPE = "decimal(38,2)"
ENTRY_TOTAL_TYPE = "decimal(38,4)"

SNAPSHOT_SCHEMA: Schema = {
    "cust": "bigint",
    "year": "int",
    "mth": "int",
    "unit": "bigint",
    "ccy": "string",
    "type": "string",
    "stage": "int",
    "poci": "string",
    "gca": MONEY_TYPE,
    "bal": MONEY_TYPE,
    "ecl": MONEY_TYPE,
    "wof": MONEY_TYPE,
    "pryr": MONEY_TYPE,
    "prlt": MONEY_TYPE,
}
ACCOUNT_KEY = ("cust", "unit")
SNAPSHOT_KEY = (*ACCOUNT_KEY, "year", "mth")
SNAPSHOT_VALUE_COLUMNS = tuple(
    name for name in SNAPSHOT_SCHEMA if name not in SNAPSHOT_KEY
)
SNAPSHOT_AMOUNT_COLUMNS = tuple(
    name for name, dtype in SNAPSHOT_SCHEMA.items() if dtype == MONEY_TYPE
)

REJECTED_SNAPSHOT_SCHEMA: Schema = {
    **SNAPSHOT_SCHEMA,
    "reason": "string",
    "copies": "bigint",
}

LEDGER_SCHEMA: Schema = {
    "date": "date",
    "year": "int",
    "month": "int",
    "cust": "string",
    "ctgy_op": "int",
    "ctgy_cl": "int",
    "ctgy": "int",
    "bal_type": "string",
    "m_type": "string",
    "tran_ccy": ENTRY_AMOUNT_TYPE,
}
LEDGER_KEY = ("cust", "date", "bal_type", "m_type", "ctgy")

CORRECTION_SCHEMA: Schema = {
    **SNAPSHOT_SCHEMA,
    "correction_id": "bigint",
    "issued_at": "timestamp_ntz",
    "change_kind": "string",
}
UNUSABLE_CORRECTION_SCHEMA: Schema = {
    **CORRECTION_SCHEMA,
    "reason": "string",
    "problem": "string",
}

SOURCE_SCHEMAS: Mapping[str, Schema] = {
    "loan_snapshots": {**SNAPSHOT_SCHEMA, "loaded_at": "timestamp_ntz"},
    "snapshot_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "snapshot_corrections": {**CORRECTION_SCHEMA, "reason": "string"},
    "ledger_archive": LEDGER_SCHEMA,
    "write_off_approvals": {
        "approval_id": "bigint",
        "approved_at": "timestamp_ntz",
        "cust": "bigint",
        "unit": "bigint",
        "amount": MONEY_TYPE,
    },
    "loan_accounts": {
        "cust": "bigint",
        "borrower_id": "bigint",
        "guarantor_id": "bigint",
        "sector": "string",
        "opened_on": "date",
        "matures_on": "date",
        "credit_limit": MONEY_TYPE,
        "interest_rate": "decimal(9,4)",
        "refinanced_from": "bigint",
    },
    "reporting_units": {
        "unit": "bigint",
        "parent_unit": "bigint",
        "unit_name": "string",
        "wof_basis": "string",
    },
    "fx_rates": {
        "ccy": "string",
        "rate_date": "date",
        "eur_rate": "decimal(12,6)",
        "published_at": "timestamp_ntz",
    },
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def enforce_schema(df: DataFrame, schema: Schema, table: str) -> DataFrame:
    """Select the declared columns, or raise `SchemaMismatchError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        (
            f"{name} is {actual_types[name]}, expected {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: " + "; ".join(mismatches))
    return df.selectExpr(*schema)
