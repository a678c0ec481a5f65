"""Lossless casts that never round, truncate or infer values, regardless of the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from onefold.functions.frames import quoted

WIDE_INTEGER_TYPE = DecimalType(38, 0)
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
NESTED_TYPES = (ArrayType, MapType, StructType)

# Ordered from narrowest to widest; each type can represent every value of the preceding ones.
INTEGRAL_TYPES = (ByteType(), ShortType(), IntegerType(), LongType(), WIDE_INTEGER_TYPE)

# Casts within a type family are allowed if the value round-trips unchanged.
TYPE_FAMILIES = ((NumericType, BooleanType), TIME_TYPES, *NESTED_TYPES)

# Formats a string must match to be cast to each type.
DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r"([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6}0*)?)?)?"
STRING_PATTERNS = {
    BooleanType: r"(?i:true|false|1|0)",
    DateType: DATE_PATTERN + r"([ T]00:00(:00(\.0+)?)?)?",
    TimestampNTZType: TIMESTAMP_PATTERN,
    TimestampType: TIMESTAMP_PATTERN + r"(Z|[+-]\d{2}:\d{2})?",
}


def try_exact_cast(field: StructField, target: DataType) -> str:
    """Build a SQL expression that casts a column to ``target``, yielding null if the cast is not lossless.

    Strings must match the full format, so neither ``1980`` nor ``2024-01-01 junk`` is a valid date. Among non-string
    types, casts must stay within a type family, such as numeric to numeric or datetime to datetime.
    """
    name = quoted(field.name)
    source = field.dataType
    sql_type = target.simpleString()
    if _is_widening_cast(source, target):
        return f"cast({name} AS {sql_type})"
    cast_expr = f"try_cast({name} AS {sql_type})"
    validity_check = None
    if isinstance(source, StringType):
        if isinstance(target, IntegralType):
            cast_expr = f"try_cast(try_cast({name} AS {WIDE_INTEGER_TYPE.simpleString()}) AS {sql_type})"
        if isinstance(target, (FloatType, DoubleType)):
            validity_check = f"cast(cast({cast_expr} AS string) AS double) = try_cast({name} AS double)"
        elif pattern := _get_string_pattern(target):
            validity_check = rf"{name} RLIKE r'\A *{pattern} *\z'"
    elif isinstance(target, StringType):
        validity_check = (
            f"is_valid_utf8({cast_expr})" if isinstance(source, BinaryType) else None
        )
    elif any(
        isinstance(source, family) and isinstance(target, family)
        for family in TYPE_FAMILIES
    ):
        round_trip = f"try_cast({cast_expr} AS {source.simpleString()})"
        validity_check = (
            f"to_json({round_trip}) = to_json({name})"
            if isinstance(source, NESTED_TYPES)
            else f"{round_trip} = {name}"
        )
    return (
        f"if({validity_check}, {cast_expr}, NULL)"
        if validity_check
        else f"cast(NULL AS {sql_type})"
    )


def exact_cast(field: StructField, target: DataType, table_name: str) -> str:
    """Like :func:`try_exact_cast`, but fail the job if a value cannot be cast losslessly.

    The error message includes the table and column but omits the value, which may contain PII.
    """
    cast_expr = try_exact_cast(field, target)
    if _is_widening_cast(field.dataType, target):
        return cast_expr
    error_message = f"table {table_name}, column {field.name}: a value does not fit {target.simpleString()}".replace(
        "'", ""
    )
    return f"if({quoted(field.name)} IS NULL, NULL, coalesce({cast_expr}, raise_error(r'{error_message}')))"


def exceeds_64_bits(data_type: DataType) -> bool:
    """Return whether the type is a decimal that can hold integers outside the bigint range."""
    return (
        isinstance(data_type, DecimalType)
        and data_type.precision - data_type.scale > 18
    )


def _is_widening_cast(source: DataType, target: DataType) -> bool:
    if source.simpleString() == target.simpleString() or isinstance(source, NullType):
        return True
    if isinstance(target, StringType):
        return not isinstance(source, (BinaryType, *NESTED_TYPES))
    if isinstance(target, BinaryType):
        return isinstance(source, StringType)
    return (
        source in INTEGRAL_TYPES
        and target in INTEGRAL_TYPES[INTEGRAL_TYPES.index(source) :]
    )


def _get_string_pattern(target: DataType) -> str | None:
    if isinstance(target, (IntegralType, DecimalType)):
        return rf"[+-]?\d*(\.\d{{0,{getattr(target, 'scale', 0)}}}0*)?"
    return STRING_PATTERNS.get(type(target))
