"""Table and column schemas as declared in the source system."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import Self


class TypeFamily(Enum):
    """Groups of source types that share the same conversion rules."""

    TEXT = auto()
    BLOB = auto()
    BINARY = auto()
    INTEGER = auto()
    DECIMAL = auto()
    FLOAT = auto()
    TIMESTAMP = auto()
    DATE = auto()
    BIT = auto()
    JSON = auto()


# Type names from common SQL dialects, grouped by family.
TYPE_NAMES = {
    TypeFamily.TEXT: [
        "char",
        "nchar",
        "bpchar",
        "varchar",
        "varchar2",
        "nvarchar",
        "character varying",
        "text",
        "mediumtext",
        "longtext",
        "clob",
        "enum",
        "uniqueidentifier",
    ],
    TypeFamily.BLOB: ["blob"],
    TypeFamily.BINARY: ["binary", "varbinary"],
    TypeFamily.INTEGER: [
        "tinyint",
        "smallint",
        "mediumint",
        "int",
        "integer",
        "bigint",
    ],
    TypeFamily.DECIMAL: ["decimal", "numeric", "number", "money", "smallmoney"],
    TypeFamily.FLOAT: ["float", "float4", "float8", "real", "double"],
    TypeFamily.TIMESTAMP: ["datetime", "timestamp"],
    TypeFamily.DATE: ["date"],
    TypeFamily.BIT: ["bit"],
    TypeFamily.JSON: ["json"],
}
# Decimal types with a fixed (precision, scale).
FIXED_DECIMALS = {"money": (19, 4), "smallmoney": (10, 4)}
_FAMILY_BY_TYPE_NAME = {
    name: family for family, names in TYPE_NAMES.items() for name in names
}


def unquoted(name: str) -> str:
    """Strip the enclosing brackets or backticks from an identifier."""
    return name[1:-1] if name[:1] + name[-1:] in ("[]", "``") else name


@dataclass(frozen=True)
class ColumnDeclaration:
    """The definition of a source column.

    Attributes:
        name: the column name, optionally quoted, e.g. `[Name]`.
        source_type: a case-insensitive type name from `TYPE_NAMES`, without its arguments.
        length: the maximum string length in characters, or None for no limit.
        precision: the total number of digits in a decimal, capped at 38.
        scale: the number of decimal places.
        unsigned: whether an integer column is unsigned.
        default: a literal, 'now' for the load time, or 'today' for the start of the load date. 'SYSDATE'
            and defaults on binary columns are not migrated.
        on_update: a value that the source system sets on every update. It is not migrated.
        identity_start: the seed value of an identity column.
    """

    name: str
    source_type: str
    length: int | None = None
    precision: int = 38
    scale: int = 0
    unsigned: bool = False
    nullable: bool = True
    default: str | None = None
    on_update: str | None = None
    identity_start: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", unquoted(self.name))
        object.__setattr__(self, "source_type", unquoted(self.source_type).lower())
        if self.source_type not in _FAMILY_BY_TYPE_NAME:
            raise ValueError(
                f"column {self.name} has the unknown type {self.source_type!r}"
            )

    @property
    def family(self) -> TypeFamily:
        return _FAMILY_BY_TYPE_NAME[self.source_type]


@dataclass(frozen=True)
class TableDeclaration:
    """The definition of a source table.

    Attributes:
        position: the export column that holds each row's unique position. It is passed through unchanged.
        columns: the declared columns, including any missing from the export.
        primary_key: the primary key columns, if any.
        unique: the columns of each unique key.
    """

    position: str
    columns: Sequence[ColumnDeclaration]
    primary_key: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "position", unquoted(self.position))
        for key in (self.primary_key, *self.unique):
            self.named(*key)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse a declaration from a JSON object whose keys match the attribute names."""
        fields = json.loads(text)
        return cls(
            **{
                **fields,
                "columns": [
                    ColumnDeclaration(**column) for column in fields["columns"]
                ],
            }
        )

    def named(self, *names: str) -> list[ColumnDeclaration]:
        """Look up columns by name. Names may be quoted."""
        columns_by_name = {column.name: column for column in self.columns}
        unknown = [name for name in names if unquoted(name) not in columns_by_name]
        if unknown:
            raise ValueError(f"no column {', '.join(unknown)} is declared")
        return [columns_by_name[unquoted(name)] for name in names]

    def only(self, *names: str) -> Self:
        """Return a copy with only the given columns and no key constraints."""
        return replace(self, columns=self.named(*names), primary_key=(), unique=())

    def redeclared(self, column: ColumnDeclaration) -> Self:
        """Return a copy in which `column` replaces the existing column of the same name."""
        (old_column,) = self.named(column.name)
        return replace(
            self,
            columns=[
                column if existing is old_column else existing
                for existing in self.columns
            ],
        )
