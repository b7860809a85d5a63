"""Conforming rows to a declared output schema and rendering them as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared type names of the output configuration and their Spark types.
DECLARED_TYPES = {
    "STRING": "string",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
    "TIMESTAMP": "timestamp",
    "INTEGER": "int",
    "INT64": "bigint",
    "BIGINT": "bigint",
    "FLOAT": "double",
    "FLOAT64": "double",
    "BOOLEAN": "boolean",
}


def output_schema(columns: DataFrame) -> list[tuple[str, str]]:
    """Ordered ``(name, spark type)`` pairs of the configuration table."""
    rows = columns.orderBy("position").select("column_name", "type_name").collect()
    out = []
    for r in rows:
        t = DECLARED_TYPES.get(r["type_name"].strip().upper())
        if t is None:
            raise ValueError(f"unknown declared type {r['type_name']!r} for {r['column_name']!r}")
        out.append((r["column_name"], t))
    return out


def ddl(schema: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in schema)


def conform(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Exactly the declared columns, in order, cast to their types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in schema])


def to_json_text(df: DataFrame, columns: list[str], out: str = "value",
                 keep: list[str] | None = None) -> DataFrame:
    """One JSON object per row; dates as yyyy-MM-dd, times as yyyy-MM-dd HH:mm:ss."""
    opts = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss"}
    return df.select(*(keep or []), F.to_json(F.struct(*columns), opts).alias(out))
