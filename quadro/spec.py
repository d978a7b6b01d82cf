"""Table specs: the typed schema, key, aliases and length limits of a table.

A spec drives every generic operator: the landing scan keeps its columns,
the typed cast follows its schema and limits, and replace-by-key uses its key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """One silver table.

    ``schema`` lists the data columns in table order (without ``_loaded_at``).
    ``required`` columns may not be NULL after typing, ``max_length`` caps
    string columns, and ``aliases`` renames source headers (upper case) before
    the columns are matched.
    """

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    aliases: dict[str, str] = field(default_factory=dict)
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def silver_schema(self) -> T.StructType:
        """Data columns followed by the load time stamp."""
        return T.StructType(list(self.schema.fields) + [T.StructField("_loaded_at", T.TimestampNTZType())])

    @property
    def raw_schema(self) -> T.StructType:
        """All data columns as text, as landed from CSV, plus the landing time."""
        fields = [T.StructField(c, T.StringType()) for c in self.columns]
        return T.StructType(fields + [T.StructField("_loaded_at", T.TimestampNTZType())])

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType
