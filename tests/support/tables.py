"""Helpers for writing small test tables and comparing results."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapledger.sources.schemas import SCHEMAS


def day(offset: float) -> datetime:
    """Return the UTC timestamp ``offset`` days after 2016-01-01."""
    return datetime(2016, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write rows as ``<table>.parquet`` files, filling missing columns with nulls."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
        if name == "voter_history":
            table = table.drop_columns(["file_id", "line_no"])
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions (all columns by default) as sorted tuples."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = (tuple(row.values()) for row in collect_dicts(selected_df))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def _count_rows(table: pa.Table) -> Counter:
    columns = (
        [f"{v:.9f}" if isinstance(v, float) else v for v in column.to_pylist()]
        for column in table.columns
    )
    return Counter(zip(*columns))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    extra = _count_rows(actual) - _count_rows(expected)
    missing = _count_rows(expected) - _count_rows(actual)
    assert (
        not extra and not missing
    ), f"surplus: {list(extra)[:3]}, missing: {list(missing)[:3]}"


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "simple"
    )
