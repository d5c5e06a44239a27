"""Land raw response lines as text files, validate them and parse them into their declared schemas.

Spark's JSON reader is too permissive for this: it accepts trailing text after an object, reads an
array as multiple rows and coerces a numeric symbol to a string. Instead, fields are parsed as
variants, and a value is accepted only if its JSON type matches the declared column type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tickerloom import files
from tickerloom.functions.conversions import SECONDS_PER_DAY, to_utc_date
from tickerloom.operators.joins import splittable_join
from tickerloom.operators.running import OrderedGroups
from tickerloom.schemas import LANDED_LINES, SOURCES, schema_of
from tickerloom.workspace import materialize

# Percent-encoding for characters that do not round-trip through a text file, and for "%" itself.
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D", "\ufeff": "%EF%BB%BF"}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

# Maps each declared type to the SQL predicate that a variant's type name must satisfy.
_VARIANT_TYPE_CHECKS = {
    "string": "= 'STRING'",
    "timestamp": "= 'STRING'",
    "boolean": "= 'BOOLEAN'",
    "int": "= 'BIGINT'",
    "bigint": "= 'BIGINT'",
    "double": "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
}


def write_raw_files(
    lines: DataFrame, folder: files.Location, by_day: bool = False
) -> None:
    """Write the ``line`` column as text files partitioned by ``source=<name>``.

    All unknown sources go to ``source=unknown``. The few lines that would not round-trip are
    escaped and written under ``escaped=true``. ``by_day`` adds a top-level ``day=<UTC date>``
    partition.
    """
    escaped = F.col("line")
    for character, escape in _ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    needs_escape = F.col("line").rlike("[\n\r\ufeff]")
    partition_cols = {"day": to_utc_date("landed_at")} if by_day else {}
    partition_cols["source"] = F.when(
        F.col("source").isin(*SOURCES), F.col("source")
    ).otherwise("unknown")
    partition_cols["escaped"] = needs_escape
    text = F.when(needs_escape, escaped).otherwise(F.col("line"))
    output_df = lines.select(
        text, *(value.alias(name) for name, value in partition_cols.items())
    )
    output_df.write.mode("append").partitionBy(*partition_cols).text(files.join(folder))


def _partition_value(name: str) -> Column:
    return F.regexp_extract("file_name", rf"\A.*/{name}=([^/]*)/", 1)


def read_raw_files(spark: SparkSession, *folders: files.Location) -> DataFrame:
    """Read the text files in the ``source=<name>`` partitions under ``folders`` as landed lines.

    ``landed_at`` is the file's modification time, or the start of the day in its ``day=<date>``
    partition if the two dates differ. ``line_id`` is a sequential ID ordered by ``landed_at``,
    file name and position in the file.
    """
    unescaped = F.col("value")
    for character, escape in reversed(_ESCAPES.items()):
        unescaped = F.replace(unescaped, F.lit(escape), F.lit(character))
    epoch_day = F.unix_date(_partition_value("day").try_cast("date"))
    day_start = F.timestamp_seconds(epoch_day.cast("long") * SECONDS_PER_DAY)
    block_key = ["landed_at", "file_name", "file_block_start"]
    lines = materialize(
        spark.read.text(
            [files.join(folder) for folder in folders], recursiveFileLookup=True
        )
        .selectExpr(
            *(
                "value",
                "_metadata.file_block_start",
                "_metadata.file_path AS file_name",
            ),
            "_metadata.file_modification_time AS written_at",
        )
        .withColumns(
            {
                "source": _partition_value("source"),
                "landed_at": F.when(
                    to_utc_date(day_start) != to_utc_date("written_at"), day_start
                ).otherwise(F.col("written_at")),
                "line": F.when(
                    _partition_value("escaped") == "true", unescaped
                ).otherwise(F.col("value")),
                "row": F.monotonically_increasing_id(),
            }
        )
        .drop("value", "written_at"),
        "raw-lines",
    )
    block_stats_df = lines.groupBy(*block_key).agg(
        F.count("*").alias("n"), F.max("row").alias("last_row")
    )
    block_ends_df = (
        OrderedGroups.of(block_stats_df, [], block_key)
        .running_sum("end", F.col("n"))
        .rows
    )
    offsets_df = materialize(
        block_ends_df.selectExpr(*block_key, "end - 1 - last_row AS shift"),
        "raw-blocks",
    )
    numbered_df = splittable_join(lines, offsets_df, block_key).withColumn(
        "line_id", F.expr("row + shift")
    )
    return numbered_df.select(*LANDED_LINES.names)


def _with_fields(
    lines: DataFrame, field_names: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Add a ``fields`` struct of the given top-level fields, null unless the line is a JSON object.

    The line is parsed as the first element of an array that ends in a sentinel derived from the
    line's hash. If the line is truncated or has trailing text, the sentinel is not parsed as the
    second element.
    """
    variant_schema = schema_of(**dict.fromkeys(field_names, VariantType()))
    sentinel = F.xxhash64("line").cast("string")
    wrapped_json = F.concat(
        F.lit("["), "line", F.lit(',{"symbol":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(wrapped_json, ArrayType(variant_schema), _STRICT_JSON)
    is_well_formed = F.get("_parsed", 1)["symbol"].cast("string") == sentinel
    # The explode stops the optimizer from inlining from_json into every downstream filter.
    return (
        lines.withColumn("_parsed", F.explode(F.array(parsed)))
        .withColumn("fields", F.when(is_well_formed, F.get("_parsed", 0)))
        .drop("_parsed")
    )


def _cast_variant_sql(variant: str, data_type: DataType) -> str:
    """Build SQL that casts a variant to ``data_type``, yielding null on a JSON type mismatch."""
    if isinstance(data_type, ArrayType):
        array_sql = f"try_variant_get({variant}, '$', 'array<variant>')"
        element_sql = _cast_variant_sql("item", data_type.elementType)
        type_check = (
            f"item IS NULL OR is_variant_null(item) OR {element_sql} IS NOT NULL"
        )
        return f"IF(forall({array_sql}, item -> {type_check}), transform({array_sql}, item -> {element_sql}), NULL)"
    if isinstance(data_type, StructType):
        fields_sql = ", ".join(
            _select_field_sql(f"variant_get({variant}, '$.{field.name}')", field)
            for field in data_type
        )
        return f"IF(schema_of_variant({variant}) LIKE 'OBJECT%', struct({fields_sql}), NULL)"
    type_name = data_type.simpleString()
    type_check = f"schema_of_variant({variant}) {_VARIANT_TYPE_CHECKS[type_name]}"
    value_sql = f"try_variant_get({variant}, '$', '{type_name}')"
    if type_name == "double":
        type_check += f" AND abs({value_sql}) < double('inf')"
    return f"IF({type_check}, {value_sql}, NULL)"


def _select_field_sql(variant: str, field: StructField) -> str:
    return f"{_cast_variant_sql(variant, field.dataType)} AS `{field.name}`"


def _rejection_reason() -> Column:
    symbol = F.expr(_cast_variant_sql("fields['symbol']", StringType()))
    return (
        F.when(
            F.col("source").isNull() | ~F.col("source").isin(*SOURCES), "unknown_source"
        )
        .when(F.col("line").rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(F.col("fields").isNull(), "malformed")
        .when(F.coalesce(symbol, F.lit("")) == "", "no_symbol")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines, unchanged, with the first rejection ``reason`` that applies.

    The reasons are ``unknown_source``, ``blank``, ``malformed`` (not one complete JSON object) and
    ``no_symbol`` (the symbol is missing, empty or not a string).
    """
    validated_df = _with_fields(lines).withColumn("reason", _rejection_reason())
    return validated_df.filter("reason IS NOT NULL").drop("fields")


def accepted_lines(lines: DataFrame, source: str) -> DataFrame:
    """Parse one source's valid lines into its declared columns, followed by ``file_name``.

    Missing and mistyped fields are null; undeclared fields are ignored. ``pos`` is set to
    ``line_id``, and ``fetched_at`` defaults to ``landed_at``.
    """
    parsed_df = _with_fields(
        lines.filter(F.col("source") == source), SOURCES[source].names
    )
    columns = [
        _select_field_sql(f"fields['{field.name}']", field) for field in SOURCES[source]
    ]
    return (
        parsed_df.filter(_rejection_reason().isNull())
        .selectExpr(*columns, "file_name", "line_id", "landed_at")
        .withColumns(
            {
                "pos": F.col("line_id"),
                "fetched_at": F.coalesce("fetched_at", "landed_at"),
            }
        )
        .drop("line_id", "landed_at")
    )


def accepted_schema(source: str) -> StructType:
    """Return the output schema of :func:`accepted_lines` for a source."""
    return StructType([*SOURCES[source], StructField("file_name", StringType())])


# Infers a value's JSON type from its first character. Strings must already be prefixed with "s".
_JSON_TYPE_SQL = """CASE left(coalesce(value, 'null'), 1)
    WHEN '[' THEN 'array' WHEN '{' THEN 'object' WHEN 's' THEN 'string' WHEN 'n' THEN 'null'
    WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""


def field_inventory(lines: DataFrame) -> DataFrame:
    """Profile the top-level fields of each source to detect schema drift.

    Reports the number of lines containing the field, the JSON types of its values, the first and
    last day it landed, and whether the source's schema declares it.
    """
    prefixed_json = F.regexp_replace("line", r'"((?:[^"\\]++|\\.)*+")', '"s$1')
    entries_df = (
        _with_fields(lines)
        .filter("fields IS NOT NULL")
        .withColumn(
            "texts", F.from_json(prefixed_json, "map<string, string>", _STRICT_JSON)
        )
        .select(
            "source",
            to_utc_date("landed_at").alias("day"),
            F.map_keys("texts").alias("names"),
            F.posexplode("texts").alias("place", "name", "value"),
        )
        .withColumns(
            {"field": F.expr("substr(name, 2)"), "kind": F.expr(_JSON_TYPE_SQL)}
        )
    )
    is_first_occurrence = F.expr("array_position(names, name) = place + 1")
    type_stats_df = entries_df.groupBy("source", "field", "kind").agg(
        F.count_if(is_first_occurrence).alias("lines"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    is_declared = F.lit(False)
    for source, schema in SOURCES.items():
        is_declared |= F.col("source").eqNullSafe(source) & F.col("field").isin(
            schema.names
        )
    return (
        type_stats_df.groupBy("source", "field")
        .agg(
            F.sum("lines").alias("lines"),
            F.array_join(F.sort_array(F.collect_set("kind")), ",").alias("kinds"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
        .withColumn("declared", is_declared)
    )
