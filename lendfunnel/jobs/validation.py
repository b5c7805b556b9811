"""Schema validation and key profiling of the source tables, to run before a refresh."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.types import ArrayType, StructType

from lendfunnel.functions.expressions import all_of, any_of, literal
from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.runtime import run_concurrently
from lendfunnel.sources.tables import TABLES, Sources, TableSpec, get_table_path

# A sentinel value for each declared type, far outside the range of real data.
_SENTINEL_DEFAULTS = {
    "int": "2147483647",
    "bigint": "9223372036854775807L",
    "string": "'\U0010ffff'",
    "date": "DATE '9998-12-30'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9998-12-30 00:00:00'",
    "decimal(18,2)": "9999999999999999.98",
    "decimal(18,6)": "999999999999.999998",
    "struct<user_id:bigint>": "named_struct('user_id', 9223372036854775807L)",
    "array<struct<site:string,created_date:date>>": (
        "array(named_struct('site', '', 'created_date', DATE '9998-12-30'))"
    ),
}
# Spark does not push down filters on these types to Parquet statistics.
_TYPES_WITHOUT_STATISTICS = ("timestamp_ntz", "struct", "array")


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def load_validated_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Load all sources, raising ``SchemaError`` if any file has a missing or mistyped column.

    The error names the column. Reading with the declared schema alone would silently fill missing
    columns with nulls. Undeclared columns are allowed and ignored.
    """

    def validate_table(name: str) -> list[str]:
        path = get_table_path(source_dir, name)
        table = TABLES[name]
        files = sources[name].inputFiles()
        reader = spark.read.option("mergeSchema", True)
        errors = _find_type_errors(reader, table, [path])
        reader = reader.option("basePath", path)
        if errors is None:
            errors = _find_schema_conflicts(reader, table, sorted(map(unquote, files)))
        if not errors and len(files) > 1:
            suspect_files = _find_suspect_files(spark, path, table)
            errors_by_file = (
                _find_type_errors(reader, table, [unquote(file)])
                for (file,) in suspect_files
            )
            errors = next(filter(None, errors_by_file), [])
        return [f"{name}.{error}" for error in errors]

    sources = Sources.from_folder(spark, source_dir)
    all_errors = [
        error
        for table_errors in run_concurrently(spark, validate_table, TABLES)
        for error in table_errors
    ]
    if all_errors:
        raise SchemaError("; ".join(all_errors))
    return sources


def _find_schema_conflicts(
    reader: DataFrameReader, table: TableSpec, files: Sequence[str]
) -> list[str]:
    """Bisect files whose schemas cannot be merged and return the first schema errors found."""
    for half in files[: len(files) // 2], files[len(files) // 2 :]:
        errors = _find_type_errors(reader, table, half)
        if errors is None:
            errors = _find_schema_conflicts(reader, table, half)
        if errors:
            return errors
    return []


def _find_type_errors(
    reader: DataFrameReader, table: TableSpec, paths: Sequence[str]
) -> list[str] | None:
    """Return the errors in the files' merged schema, or None if the schemas cannot be merged."""
    try:
        actual_types = dict(reader.parquet(*paths).dtypes)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None
    return [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in table.columns.items()
        if actual_types.get(column) != expected_type
    ]


def _find_suspect_files(
    spark: SparkSession, path: str, table: TableSpec
) -> Iterator[Row]:
    """Find files that may be missing a column or nested field, which schema merging would hide.

    Each column is read with a sentinel as its default value. Files that contain the column are
    ruled out by Parquet statistics, or by scanning only that column when statistics cannot be used.
    """
    schema = StructType.fromDDL(table.schema)
    predicate_groups: dict[bool, list[str]] = {}
    for field in schema:
        declared_type = table.columns[field.name]
        field.metadata = {"EXISTS_DEFAULT": _SENTINEL_DEFAULTS[declared_type]}
        is_sentinel = f"{field.name} = {_SENTINEL_DEFAULTS[declared_type]}"
        predicate_groups.setdefault(
            declared_type.startswith(_TYPES_WITHOUT_STATISTICS), []
        ).append(is_sentinel)
    df = spark.read.schema(schema).parquet(path)
    sentinel_dfs = (
        df.filter(any_of(*group)).select("_metadata.file_path")
        for group in predicate_groups.values()
    )
    array_columns = (
        field.name for field in schema if isinstance(field.dataType, ArrayType)
    )
    null_field_dfs = (
        _find_files_with_null_field(df, column) for column in array_columns
    )
    return union_by_name(*sentinel_dfs, *null_field_dfs).distinct().toLocalIterator()


def _find_files_with_null_field(df: DataFrame, column: str) -> DataFrame:
    """Find files where a field of an array-of-structs column is null in every element."""
    elements_df = df.selectExpr("_metadata.file_path", f"inline({column})")
    has_null_field = any_of(*(f"count({name}) = 0" for name in elements_df.columns[1:]))
    return (
        summarize(elements_df, ["file_path"], unfilled=has_null_field)
        .filter("unfilled")
        .drop("unfilled")
    )


def profile_keys(sources: Sources) -> DataFrame:
    """Count null-key rows and duplicate keys per source table. Duplicates inflate amounts."""
    return union_by_name(
        *run_concurrently(
            sources.spark, lambda name: _profile_table(sources, name), TABLES
        )
    )


def _profile_table(sources: Sources, name: str) -> DataFrame:
    grain = TABLES[name].grain
    key_not_null = all_of(*(f"{column} IS NOT NULL" for column in grain))
    return summarize(
        summarize(sources[name], grain, keyed=key_not_null, key_rows="count(*)"),
        [],
        table_name=literal(name),
        total_rows="coalesce(sum(key_rows), 0)",
        null_key_rows="coalesce(sum(IF(keyed, 0, key_rows)), 0)",
        distinct_keys="count_if(keyed)",
        repeated_keys="count_if(keyed AND key_rows > 1)",
        max_key_rows="coalesce(max(IF(keyed, key_rows, 0)), 0)",
    )
