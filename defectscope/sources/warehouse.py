"""Reading the star schema from a relational warehouse over JDBC.

Two ways in:

* ``warehouse_star`` reads the three tables and lets Spark join them, with
  column pruning and filters pushed into each table's SQL;
* ``warehouse_extract`` sends the closed-project extract itself (join and
  status filter) to the database as a subquery, as an analyst would.

Both read in parallel: the fact rows are split into disjoint ``date_key``
ranges, one per JDBC partition (yearly by default), so no single connection
carries the whole table and a hot project does not unbalance the split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectscope import schemas

EXTRACT_QUERY = """SELECT d.date_key, p.project_key, p.project_name, p.business_unit, p.methodology, c.day_date AS defect_date
FROM {defects} d
JOIN {projects} p ON d.project_key = p.project_key
JOIN {calendar} c ON d.date_key = c.date_key
WHERE p.status IN ('Completado', 'Terminado')"""


@dataclass(frozen=True)
class Warehouse:
    """Connection settings and table names of a JDBC warehouse."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    defects: str = "defects"
    projects: str = "projects"
    calendar: str = "calendar_days"
    first_year: int = 2010
    last_year: int = 2030
    fetch_size: int = 10_000


def date_key_predicates(first_year: int, last_year: int, column: str = "date_key") -> list[str]:
    """Disjoint WHERE clauses covering every ``date_key`` (nulls and outliers included)."""
    preds = [f"{column} IS NULL OR {column} < {first_year * 10000}"]
    preds += [f"{column} >= {y * 10000} AND {column} < {(y + 1) * 10000}" for y in range(first_year, last_year + 1)]
    preds.append(f"{column} >= {(last_year + 1) * 10000}")
    return preds


def _props(w: Warehouse) -> dict[str, str]:
    return {"fetchsize": str(w.fetch_size), **dict(w.properties)}


def read_warehouse_table(spark: SparkSession, w: Warehouse, table: str,
                         predicates: Sequence[str] | None = None) -> DataFrame:
    if predicates:
        return spark.read.jdbc(w.url, table, predicates=list(predicates), properties=_props(w))
    return spark.read.jdbc(w.url, table, properties=_props(w))


def _conform(df: DataFrame, schema) -> DataFrame:
    """Cast to the declared schema; a missing column fails the job."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def warehouse_star(spark: SparkSession, w: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """defects (read in parallel by date_key range), projects and calendar_days."""
    defects = read_warehouse_table(spark, w, w.defects, date_key_predicates(w.first_year, w.last_year))
    return (
        _conform(defects, schemas.DEFECTS),
        _conform(read_warehouse_table(spark, w, w.projects), schemas.PROJECTS),
        _conform(read_warehouse_table(spark, w, w.calendar), schemas.CALENDAR_DAYS),
    )


def extract_query(w: Warehouse) -> str:
    return EXTRACT_QUERY.format(defects=w.defects, projects=w.projects, calendar=w.calendar)


def warehouse_extract(spark: SparkSession, w: Warehouse) -> DataFrame:
    """The closed-project extract computed by the database, read in parallel.

    Returns ``(project_key, project_name, business_unit, methodology, defect_date)``,
    one row per joined defect.
    """
    subquery = f"({extract_query(w)}) extract"
    preds = date_key_predicates(w.first_year, w.last_year)
    return spark.read.jdbc(w.url, subquery, predicates=preds, properties=_props(w)).drop("date_key")
