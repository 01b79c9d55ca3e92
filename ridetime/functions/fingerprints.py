"""Row hashes that can be summed into checksums to compare tables without shuffling their rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def fingerprint(schema: str) -> Column:
    """Hash the columns in ``schema``, returning a decimal so that sums don't overflow.

    Spark's hash ignores nulls and array boundaries, so null flags and array sizes are hashed too.
    """
    fields = DataType.fromDDL(schema)
    signatures = [
        _null_and_size_signature(F.col(field.name), field.dataType) for field in fields
    ]
    return F.xxhash64(*fields.names, *signatures).cast("decimal(38, 0)")


def _null_and_size_signature(value: Column, data_type: DataType) -> Column:
    """Recursively compute the null flags and array sizes of ``value``."""
    if isinstance(data_type, StructType):
        return F.struct(
            F.isnull(value),
            *[_null_and_size_signature(value[f.name], f.dataType) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        entries = F.transform(
            value, lambda entry: _null_and_size_signature(entry, data_type.elementType)
        )
        return F.struct(F.isnull(value), F.array_size(value), entries)
    return F.isnull(value)
