"""Normalize typed chat tables into canonical turns using only built-in Spark functions.

All rows of a table share one schema, so it is fingerprinted once. The matching layout is compiled
to column expressions, so no row is parsed or leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    nullif,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructType

from lendfunnel.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnSpec,
    to_json_records,
    to_struct_records,
    normalize_turns,
    compute_fingerprint,
    find_layout,
)

_Visitor = Callable[[Column, DataType], Column]


def normalize_table_turns(
    df: DataFrame, position: str | None = None, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the same turns as ``normalize_turns`` on ``to_json_records``, without using JSON.

    Falls back to JSON only if the schema matches no layout, since the fields may then be stored in
    maps whose keys vary by row.
    """
    records = to_struct_records(df, position)
    record_type = records.schema["record"].dataType
    paths = set(iter_schema_paths(record_type))
    if not (layout := find_layout(paths, layouts)):
        return normalize_turns(to_json_records(df, position), layouts)
    turns = (
        _flat_map_path(
            col("record"), record_type, spec.each, _make_turn_visitor(spec, layout)
        )
        for spec in layout.turns
    )
    exploded = posexplode(concat(*turns)).alias("step", "turn")
    return records.select("conv_id", "position", exploded).select(
        "conv_id",
        "position",
        "step",
        "turn.*",
        lit(compute_fingerprint(paths)).alias("fingerprint"),
        lit(layout.name).alias("layout"),
    )


def iter_schema_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Yield the path of every field in a Spark type, in the format of ``iter_field_paths``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            child_path = f"{path}.{field.name}" if path else field.name
            yield child_path
            yield from iter_schema_paths(field.dataType, child_path)
    elif isinstance(data_type, ArrayType):
        yield from iter_schema_paths(data_type.elementType, f"{path}[]")


def _flat_map_path(
    value: Column, data_type: DataType, path: str, visit: _Visitor
) -> Column:
    """Apply ``visit`` to each value at ``path`` and concatenate the resulting arrays."""
    if not path:
        return visit(value, data_type)
    segment, _, rest = path.partition(".")
    name = segment.removesuffix("[]")
    if not isinstance(data_type, StructType) or name not in data_type.names:
        return array()
    value, data_type = value[name], data_type[name].dataType
    if name == segment:
        return _flat_map_path(value, data_type, rest, visit)
    if not isinstance(data_type, ArrayType):
        return array()
    arrays = transform(
        value,
        lambda element: _flat_map_path(element, data_type.elementType, rest, visit),
    )
    return coalesce(flatten(arrays), array())


def _extract_text(value: Column, data_type: DataType, *paths: str) -> Column:
    def to_string_array(leaf: Column, leaf_type: DataType) -> Column:
        is_scalar = isinstance(leaf_type, AtomicType)
        return array(nullif(leaf.cast("string"), lit(""))) if is_scalar else array()

    texts = (
        _flat_map_path(value, data_type, path, to_string_array).cast("array<string>")
        for path in paths
    )
    return concat_ws("\n\n", *texts)


def _make_turn_visitor(spec: TurnSpec, layout: Layout) -> _Visitor:
    def visit(value: Column, data_type: DataType) -> Column:
        role = raw_role = (
            _extract_text(value, data_type, spec.role_path)
            if spec.role_path
            else lit(spec.role)
        )
        for source_role, canonical_role in layout.roles:
            role = when(raw_role == source_role, canonical_role).otherwise(role)
        text = _extract_text(value, data_type, *spec.text_paths)
        turn = array(struct(role.alias("role"), text.alias("text")))
        return when(text != "", turn).otherwise(array()) if spec.optional else turn

    return visit
