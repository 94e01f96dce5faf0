"""Schema-checked table scans.

A stored table is read with its own file schema and compared with the
declared one before anything else runs: a missing column or a column of
another type raises instead of turning into silent NULLs. The check reads
file metadata only; the scan itself stays lazy, so Catalyst still prunes
columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import TABLES


# Conditions Spark reports for a folder with no table in it.
_NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present
    with its declared type."""
    found = {f.name: f.dataType for f in actual.fields}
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
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def scan_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a stored table, validate it and return exactly the declared columns.

    ``fmt`` and ``options`` select the connector, e.g. ``parquet`` or a
    catalog-backed store; with ``fmt='table'`` the path is a table name.
    """
    if fmt == "table":
        df = spark.read.table(path)
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(path)
    check_schema(df.schema, schema, path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables with its declared schema."""
    return scan_table(spark, table_path(root, name), TABLES[name])


def quoted_name(name: str) -> str:
    """A catalog name such as ``namespace.table`` with each part quoted."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def name_for(location: str, table: str) -> str:
    """A catalog name for ``table`` in a namespace of its own for ``location``."""
    return f"postings_{hashlib.sha1(location.encode()).hexdigest()[:10]}.{table}"


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Create namespace and table ``name`` if absent; leave an existing one as is.

    ``name`` may be ``namespace.table``. With ``location`` the table is
    external and adopts any data already stored there, if that has the declared
    columns (else :class:`SchemaMismatch`). Returns the table.
    """
    if location and table_exists(spark, location, fmt):
        check_schema(spark.read.format(fmt).load(location).schema, schema, location)
    if "." in name:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted_name(name.rpartition('.')[0])}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    quoted = location.replace("\\", "\\\\").replace("'", "\\'") if location else None
    where = f" LOCATION '{quoted}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted_name(name)} ({columns}) USING {fmt}{where}")
    return spark.read.table(name)


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a readable table is stored at ``path``."""
    try:
        spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if (err.getCondition() or "") in _NO_TABLE:
            return False
        raise
    return True


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one data file rather than a folder."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        files = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    except AnalysisException as err:
        if (err.getCondition() or "") in _NO_TABLE:
            return False
        raise
    return len(files) == 1 and unquote(files[0]["path"]).endswith(f"/{name}") and not unquote(files[0]["path"]).endswith(f"/{name}/{name}")
