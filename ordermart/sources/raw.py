"""The raw operational layer: declared schemas, conforming reads and the ingest job.

The five exports arrive as a loader receives them: required values can be NULL, rows can
repeat exactly, and text is as typed. Reading conforms every column to its declared type with
ANSI casts, so a value that does not fit fails the job instead of turning into NULL. No value is
trimmed or re-cased; validation lives in ``ordermart.operators.quality``.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns and Spark types of the five raw tables, in table order.
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "raw_customers": [
        ("customer_id", "bigint"),
        ("customer_name", "string"),
        ("signup_date", "date"),
        ("city", "string"),
    ],
    "raw_restaurants": [
        ("restaurant_id", "bigint"),
        ("restaurant_name", "string"),
        ("cuisine", "string"),
        ("city", "string"),
        ("commission_rate", "decimal(5,4)"),
    ],
    "raw_delivery_partners": [
        ("partner_id", "bigint"),
        ("partner_name", "string"),
        ("vehicle_type", "string"),
        ("city", "string"),
    ],
    "raw_orders": [
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("restaurant_id", "bigint"),
        ("order_ts", "timestamp_ntz"),
        ("order_status", "string"),
        ("subtotal_inr", "decimal(10,2)"),
        ("delivery_fee_inr", "decimal(10,2)"),
        ("discount_inr", "decimal(10,2)"),
    ],
    "raw_deliveries": [
        ("order_id", "bigint"),
        ("partner_id", "bigint"),
        ("assigned_ts", "timestamp_ntz"),
        ("picked_up_ts", "timestamp_ntz"),
        ("delivered_ts", "timestamp_ntz"),
        ("promised_minutes", "int"),
        ("customer_rating", "decimal(2,1)"),
    ],
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Columns that a loader may omit, with the value every row then takes.
RAW_DEFAULTS: dict[tuple[str, str], str] = {("raw_orders", "discount_inr"): "0.00"}


def ddl(table: str) -> str:
    """The DDL string of a raw table, usable as a reader schema."""
    return ", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS[table])


def key_column(table: str) -> str:
    """The natural key of a raw table: its first column."""
    return RAW_SCHEMAS[table][0][0]


@dataclass(frozen=True)
class Raw:
    """The five raw tables, each conformed to its declared schema."""

    raw_customers: DataFrame
    raw_restaurants: DataFrame
    raw_delivery_partners: DataFrame
    raw_orders: DataFrame
    raw_deliveries: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def map(self, fn) -> "Raw":
        """Apply ``fn(name, df)`` to every table."""
        return Raw(**{n: fn(n, df) for n, df in self.tables().items()})


def conform(table: str, df: DataFrame) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, cast to their declared types.

    A declared column that ``df`` lacks takes its default (a missing discount becomes 0.00);
    one without a default is an error. Casts are ANSI casts, so an unfit value raises.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for name, dtype in RAW_SCHEMAS[table]:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif (table, name) in RAW_DEFAULTS:
            cols.append(F.lit(RAW_DEFAULTS[(table, name)]).cast(dtype).alias(name))
        else:
            raise ValueError(f"{table} lacks required column {name}")
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str) -> Raw:
    """Read the five raw exports ``<path>/<table>.parquet`` conformed to their schemas."""
    return Raw(
        **{t: conform(t, spark.read.parquet(f"{path.rstrip('/')}/{t}.parquet")) for t in RAW_TABLES}
    )


def raw_from_frames(frames: dict[str, DataFrame]) -> Raw:
    """Conform five caller-supplied DataFrames, keyed by raw table name."""
    return Raw(**{t: conform(t, frames[t]) for t in RAW_TABLES})


def distinct_rows(raw: Raw) -> Raw:
    """Collapse exact repeated rows (NULLs compare equal) in every table.

    ``distinct`` aggregates on every column; its partial aggregate removes repeats inside each
    map task before the shuffle, so a heavily repeated row never reaches one reducer in bulk.
    """
    return raw.map(lambda _n, df: df.distinct())
