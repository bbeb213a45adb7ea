"""Size estimates for values in Spark's internal row format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

WORD_BYTES = 8


def size_in_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in bytes, including offset and padding. Fixed-width types return a plain ``int``."""
    if isinstance(data_type, StringType | BinaryType):
        return 2 * WORD_BYTES + coalesce(octet_length(value), lit(0)).cast("long")
    if isinstance(data_type, StructType):
        return 2 * WORD_BYTES + sum(
            size_in_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, MapType):
        key_bytes = size_in_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + size_in_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        data_bytes = aggregate(
            value,
            zero,
            lambda acc, element: acc + size_in_bytes(element, data_type.elementType),
        )
        return 3 * WORD_BYTES + coalesce(data_bytes, zero)
    return 3 * WORD_BYTES if isinstance(data_type, DecimalType) else WORD_BYTES
