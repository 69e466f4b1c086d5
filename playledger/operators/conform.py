"""Conform a stage to its contract before it is stored.

Absent columns are added as typed nulls, extra columns are dropped, columns are
put in contract order, and names are matched case-insensitively.  Values are
never cast: a present column of another type fails the job, naming every
mismatched column.  Nullability, including inside arrays, is a data rule and
is ignored here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


class SchemaMismatchError(ValueError):
    """Raised when columns present in the data have another type than the contract."""

    def __init__(self, mismatches: list[tuple[str, DataType, DataType]]):
        self.columns = [name for name, _, _ in mismatches]
        details = ", ".join(
            f"{name} ({found.simpleString()} instead of {expected.simpleString()})"
            for name, found, expected in mismatches
        )
        super().__init__(f"columns with a type other than the contract's: {details}")


def without_nullability(data_type: DataType) -> DataType:
    """The same type with every nested nullability flag set to true."""
    if isinstance(data_type, ArrayType):
        return ArrayType(without_nullability(data_type.elementType), True)
    if isinstance(data_type, MapType):
        return MapType(without_nullability(data_type.keyType), without_nullability(data_type.valueType), True)
    if isinstance(data_type, StructType):
        return StructType([StructField(f.name, without_nullability(f.dataType), True) for f in data_type.fields])
    return data_type


def enforce_schema(df: DataFrame, contract: StructType) -> DataFrame:
    """Exactly the contract's columns, in its order; fail on a type mismatch."""
    present = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    mismatches = []
    for target in contract.fields:
        source = present.get(target.name.lower())
        if source is None:
            columns.append(F.lit(None).cast(target.dataType).alias(target.name))
            continue
        if without_nullability(source.dataType) != without_nullability(target.dataType):
            mismatches.append((target.name, source.dataType, target.dataType))
        columns.append(F.col(f"`{source.name}`").alias(target.name))
    if mismatches:
        raise SchemaMismatchError(mismatches)
    return df.select(*columns)
