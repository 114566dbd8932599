"""Parquet table reader with declared schemas.

A table named ``name`` lives at ``{tables_dir}/{name}.parquet`` (a file or a
folder of part files).  The declared schema is checked against the stored one
before reading, so a missing column or a changed type fails the job at the
source rather than turning into nulls or wrong counts further down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from defectscope import schemas


class SchemaMismatchError(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise when a declared column is missing or stored with another type."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"table {name}: " + "; ".join(problems))


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType | None = None,
    verify: bool = True,
) -> DataFrame:
    """Read one table with its declared schema.

    Only the Parquet footer is consulted for the check; the scan itself is
    lazy, so column pruning and filter pushdown still apply downstream.
    """
    declared = schema if schema is not None else schemas.TABLES[name]
    path = table_path(tables_dir, name)
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_star(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three star tables: defects, projects and calendar_days."""
    return (
        read_table(spark, tables_dir, "defects"),
        read_table(spark, tables_dir, "projects"),
        read_table(spark, tables_dir, "calendar_days"),
    )
