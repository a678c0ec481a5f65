"""Dynamic masking of personal data, based on column tag, column type and reader.

Masking is a single projection, so it works on both batch and streaming DataFrames. It only protects the data
returned to a reader; the platform must control access to the underlying files.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from onefold.functions import masks
from onefold.functions.frames import quoted
from onefold.specs import ConfigError, Domain

TAG_KEY = "personal_data"
MASKABLE_TYPES = (StringType, NumericType, DateType, TimestampType, TimestampNTZType)

# Valid values for a personal-data tag.
ALLOWED_TAGS = (
    "DEFAULT",
    "DEFAULT_INITIAL",
    "DEFAULT_KEEPLENGTH",
    "DEFAULT_EMAIL",
    "DEFAULT_DATE",
    "DEFAULT_FULLNAME",
    "DEFAULT_FIRSTNAME",
    "DEFAULT_LASTNAME",
    "DEFAULT_POSTCODE",
    "DEFAULT_NHSNUMBER",
)


@dataclass(frozen=True)
class Reader:
    """A reader's active role and any additional session roles."""

    role: str = "ordinary"
    session_roles: Collection[str] = ()


@dataclass(frozen=True)
class Exemption:
    """A masking exemption for readers whose active role is in ``roles`` or who hold any of ``session_roles``."""

    roles: Collection[str] = ()
    session_roles: Collection[str] = ()

    def covers(self, reader: Reader) -> bool:
        reader_roles = {reader.role, *reader.session_roles}
        return reader.role in self.roles or not reader_roles.isdisjoint(
            self.session_roles
        )


@dataclass(frozen=True)
class MaskPolicy:
    """Masking exemptions per column type, and the fallback for tags with no rule for their column's type.

    Attributes:
        unknown_tags: ``mask`` applies the type's constant mask; ``pass`` leaves the value unmasked.
        hidden_characters: Regular expression for the characters that the initials mask replaces with asterisks.
    """

    text: Exemption = Exemption(("admin",))
    number: Exemption = Exemption(("engineer",), session_roles=("loader",))
    date: Exemption = Exemption(("engineer",), session_roles=("loader",))
    timestamp: Exemption = Exemption(("engineer", "loader"))
    unknown_tags: str = "mask"
    hidden_characters: str = masks.MASKED_CHARS_PATTERN

    def __post_init__(self) -> None:
        if self.unknown_tags not in ("mask", "pass"):
            raise ConfigError(
                f"unknown_tags must be 'mask' or 'pass', got {self.unknown_tags!r}"
            )


def get_column_tags(df: DataFrame) -> dict[str, str]:
    """Return the personal-data tags from the column metadata, keyed by column name."""
    return {
        field.name: field.metadata[TAG_KEY]
        for field in df.schema
        if TAG_KEY in field.metadata
    }


def tag_columns(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Attach tags as column metadata, which is preserved when writing to Parquet."""
    _check_tags(df, tags)
    columns = {name: quoted(name) for name in df.columns}
    for name, tag in tags.items():
        columns[name] = F.expr(quoted(name)).alias(
            name, metadata={**df.schema[name].metadata, TAG_KEY: tag}
        )
    return df.select(*columns.values())


def with_domain_tags(masters: DataFrame, domain: Domain) -> DataFrame:
    """Reapply the domain's tags to the matching columns of a derived masters DataFrame."""
    return tag_columns(
        masters,
        {name: tag for name, tag in domain.tags.items() if name in masters.columns},
    )


def masked_view(
    df: DataFrame,
    tags: Mapping[str, str] | None = None,
    *,
    reader: Reader = Reader(),
    policy: MaskPolicy = MaskPolicy(),
) -> DataFrame:
    """Return ``df`` masked for ``reader``, preserving column names and types.

    ``tags`` is merged with the tags in the column metadata. Pass it for any derived DataFrame, because most
    expressions drop column metadata. Raises ``ConfigError`` if no column is tagged, since nothing would be masked.
    """
    all_tags = {**get_column_tags(df), **(tags or {})}
    if not all_tags:
        raise ConfigError("no column is tagged as personal data; pass the tags")
    _check_tags(df, all_tags)
    column_masks = {
        name: _build_mask(df.schema[name], tag, reader, policy)
        for name, tag in all_tags.items()
    }
    return df.withColumns(
        {name: mask for name, mask in column_masks.items() if mask is not None}
    )


def _check_tags(df: DataFrame, tags: Mapping[str, str]) -> None:
    for name, tag in tags.items():
        if name not in df.columns:
            raise ConfigError(f"cannot tag missing column {name}")
        if tag not in ALLOWED_TAGS:
            raise ConfigError(
                f"tag {tag!r} of column {name} is not one of {ALLOWED_TAGS}"
            )


def _build_mask(
    field: StructField, tag: str, reader: Reader, policy: MaskPolicy
) -> Column | None:
    """Return the mask expression for a tagged column, or None if the reader may see it unmasked."""
    value = F.col(quoted(field.name))
    data_type = field.dataType
    mask_unknown = policy.unknown_tags == "mask"
    if isinstance(data_type, StringType):
        if policy.text.covers(reader):
            return None
        if tag == "DEFAULT_INITIAL":
            return masks.mask_initials(value, policy.hidden_characters)
        return masks.mask_string() if tag == "DEFAULT" or mask_unknown else None
    if isinstance(data_type, NumericType):
        if policy.number.covers(reader):
            return None
        if tag == "DEFAULT_KEEPLENGTH":
            return masks.mask_keep_length(value, data_type)
        return (
            masks.mask_number(data_type)
            if tag != "DEFAULT_INITIAL" or mask_unknown
            else None
        )
    if isinstance(data_type, DateType):
        return None if policy.date.covers(reader) else masks.mask_date()
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return (
            None if policy.timestamp.covers(reader) else masks.mask_timestamp(data_type)
        )
    raise ConfigError(
        f"column {field.name} is tagged, but {data_type.simpleString()} has no mask"
    )
