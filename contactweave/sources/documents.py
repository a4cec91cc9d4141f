"""Read document collections through a Spark connector or from JSON Lines files."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contactweave.folders import Folder
from contactweave.operators.columns import named
from contactweave.operators.export_lines import (
    FIELD_TYPES,
    SOURCE_FIELD_MAP,
    get_accepted_documents,
    validate_lines,
)
from contactweave.sources.table import Source

JSON_LINES = "json"
MAX_FIELDS = 1000

_STORE_TYPES = {"id": "bigint", "updatedAt": "timestamp"}
_STORE_SCHEMA = ", ".join(
    f"{field} {_STORE_TYPES.get(field, 'string')}"
    for field in SOURCE_FIELD_MAP.values()
)
_COLUMN_NAMES = {field: column for column, field in SOURCE_FIELD_MAP.items()}
_ADDRESS_OPTIONS = {"mongodb": "connection.uri"}
_UPDATED_AT_UTC_EXPR = (
    "timestamp_ntz'1970-01-01' + unix_micros(updated_at) * interval 1 microsecond"
)


class Collection(Source):
    """A document collection whose source fields are mapped to this library's column names.

    ``format`` is ``json`` for a directory of JSON Lines files, or the name of any other Spark data source.
    For ``mongodb``, ``address`` is the connection URI and ``options`` specifies the database and collection.

    The schema is explicit, with ``location`` as a string, because schema inference depends on which documents
    are sampled. With ``all_fields``, any extra fields are appended under their original names.
    For JSON Lines, these are discovered with a full scan so that rare fields are not missed.
    """

    def __init__(
        self,
        spark: SparkSession,
        format: str,
        address: str,
        options: Mapping[str, str] | None = None,
        all_fields: bool = False,
    ):
        self._spark = spark
        self._format = format
        self._options = {
            _ADDRESS_OPTIONS.get(format, "path"): address,
            **(options or {}),
        }
        self._all_fields = all_fields

    @property
    def address(self) -> str:
        if "path" in self._options:
            return Folder(self._spark, self._options["path"]).uri
        return f"{self._format}:{self._options.get('database')}/{self._options.get('collection')}"

    def read(self) -> DataFrame:
        return self.documents(self.check())

    def check(self) -> DataFrame:
        """Return all source records, both valid and invalid, in the output format of ``validate_lines``."""
        extra_fields = self._other_fields
        if self._format == JSON_LINES:
            return validate_lines(self._lines(), extra_fields.names)
        source_df = (
            self._reader()
            .schema(StructType([*StructType.fromDDL(_STORE_SCHEMA), *extra_fields]))
            .load()
        )
        extra_cols = (
            [F.struct(*map(named, extra_fields.names)).alias("other_fields")]
            if extra_fields
            else []
        )
        documents = source_df.select(
            *[F.col(field).alias(column) for column, field in SOURCE_FIELD_MAP.items()],
            *extra_cols,
        )
        return documents.withColumns(
            {
                "updated_at": F.expr(_UPDATED_AT_UTC_EXPR),
                "raw_line": F.expr("if(doc_id is null, to_json(struct(*)), null)"),
                "reason": F.expr("if(doc_id is null, 'missing_id', null)"),
            }
        )

    def documents(self, validated_df: DataFrame) -> DataFrame:
        """Return the valid documents from ``check``, suffixing ``_`` to field names that collide case-insensitively."""
        column_names = list(SOURCE_FIELD_MAP)
        used_names = {*column_names, *FIELD_TYPES, "location_is_array", ""}
        for name in self._other_fields.names:
            while name.lower() in used_names and name not in FIELD_TYPES:
                name += "_"
            column_names.append(name)
            used_names.add(name.lower())
        return (
            get_accepted_documents(validated_df)
            .select(
                *SOURCE_FIELD_MAP, *["other_fields.*"] if self._other_fields else []
            )
            .toDF(*column_names)
        )

    @cached_property
    def _other_fields(self) -> StructType:
        if not self._all_fields:
            return StructType()
        if self._format != JSON_LINES:
            return StructType(
                [
                    field
                    for field in self._reader().load().schema
                    if field.name not in _COLUMN_NAMES
                ]
            )
        valid_lines = get_accepted_documents(
            validate_lines(self._lines().withColumn("line", F.col("raw_line")))
        )
        keys = (
            valid_lines.select(F.explode(F.json_object_keys("line")))
            .distinct()
            .limit(MAX_FIELDS + 1)
            .collect()
        )
        if len(keys) > MAX_FIELDS:
            raise ValueError(
                f"The collection has over {MAX_FIELDS} fields, too many for columns; flatten it instead."
            )
        return StructType(
            [
                StructField(key, StringType())
                for (key,) in sorted(keys)
                if key not in _COLUMN_NAMES
            ]
        )

    def _lines(self) -> DataFrame:
        lines = self._reader().format("text").option("lineSep", "\n").load()
        return lines.selectExpr("_metadata.file_name", "value as raw_line")

    def _reader(self) -> DataFrameReader:
        return self._spark.read.format(self._format).options(**self._options)


def write_json_lines(export_df: DataFrame, path: str) -> None:
    """Write raw export lines to a new directory of JSON Lines files.

    Embedded line feeds become carriage returns, which JSON treats the same way but which do not split the record.
    """
    export_df.select(F.replace("raw_line", F.lit("\n"), F.lit("\r"))).write.text(
        path, lineSep="\n"
    )
