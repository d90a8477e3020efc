"""Convert small Python values, such as model parameters, to SQL literals and DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_lookup_sql(mapping: Mapping[int, object], value_type: str, key: str) -> str:
    """Return SQL that looks up an integer key in a small numeric map, yielding null if it is missing.

    Spark passes the map literal to generated code as an object reference, so a loop that only changes
    the values compiles its plan once.
    """
    entries_json = json.dumps(
        [{"key": map_key, "value": value} for map_key, value in mapping.items()]
    )
    entries_sql = (
        f"from_json('{entries_json}', 'array<struct<key:int,value:{value_type}>>')"
    )
    return f"try_element_at(map_from_entries({entries_sql}), {key})"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame backed by a local relation, which has a known size and needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
