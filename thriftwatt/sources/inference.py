"""Infer column types from every value in the delivered files.

Each value is mapped to a bitmask of its compatible types, and a column's masks are combined with bitwise `AND`.
There are few distinct masks, so each task shuffles only a few rows per file and column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thriftwatt.errors import SourceError
from thriftwatt.functions import parsing
from thriftwatt.functions.delimited import unquote
from thriftwatt.functions.names import safe_name, map_label
from thriftwatt.operators.skew import Lookup
from thriftwatt.sources.deliveries import Deliveries, Field

MAX_INFERRED_COLUMNS_KEY = "spark.thriftwatt.maxInferredColumns"

# Parser for each supported type, ordered from narrowest to widest.
_TYPE_PARSERS = {
    "int": parsing.integer,
    "bigint": parsing.long_integer,
    "decimal": lambda text: text.try_cast("decimal(38,0)"),
    "double": parsing.decimal_number,
    "date": parsing.iso_date,
    "timestamp": parsing.utc_time,
    "boolean": lambda text: text.try_cast("boolean"),
    "string": parsing.plain_text,
}
_TYPE_BITS = {name: 1 << index for index, name in enumerate(_TYPE_PARSERS)}


def file_schemas(deliveries: Deliveries) -> DataFrame:
    """Infer each file's schema: `file_id`, `col_no`, `col_name` and the narrowest `data_type` per column."""
    columns = (
        _count_type_masks(deliveries)
        .groupBy("file", "place", "file_id", "col_name")
        .agg(_infer_narrowest_type())
    )
    return columns.select(
        "file_id", (F.col("place") + 1).alias("col_no"), "col_name", "data_type"
    )


def detect_schema_drift(
    deliveries: Deliveries, declared_types: Mapping[str, str]
) -> DataFrame:
    """Return each file's missing, unexpected and type-mismatched columns relative to `declared_types`.

    Values are parsed as they are during a load, including decimal commas. An empty column has no
    inferred type and matches any declared type. For duplicate column names, the first is used.
    """
    col_name = F.col("col_name")
    declared_bit = map_label(
        col_name,
        {header: str(_TYPE_BITS[dtype]) for header, dtype in declared_types.items()},
    ).cast("int")
    n_values = F.zeroifnull(F.sum(F.when(F.col("mask").isNotNull(), F.col("count"))))
    n_unreadable = F.zeroifnull(
        F.sum(F.when(F.col("mask").bitwiseAND(declared_bit) == 0, F.col("count")))
    )
    column_stats = F.struct(
        F.when(n_values > 0, _infer_narrowest_type()).alias("data_type"),
        n_values.alias("n_values"),
        n_unreadable.alias("n_unreadable"),
    )
    actual = (
        _count_type_masks(deliveries, decimal_comma=True)
        .groupBy("file", "place", "file_id", "col_name")
        .agg(column_stats.alias("found"))
        .groupBy("file", "file_id", "col_name")
        .agg(F.min_by("found", "place").alias("found"))
    )
    expected = deliveries.headers.select(
        "file", "file_id", F.explode(F.lit(list(declared_types))).alias("col_name")
    )
    issue = (
        F.when(F.col("found").isNull(), "missing")
        .when(declared_bit.isNull(), "unexpected")
        .when(F.col("found.n_unreadable") > 0, "retyped")
    )
    return (
        expected.join(actual, ["file", "file_id", "col_name"], "full")
        .withColumns(
            {"declared_type": map_label(col_name, declared_types), "issue": issue}
        )
        .select("file_id", "col_name", "declared_type", "found.*", "issue")
        .where(F.col("issue").isNotNull())
    )


def with_inferred_fields(
    deliveries: Deliveries,
    known_fields: Sequence[Field] = (),
    *,
    decimal_comma: bool = True,
    safe_names: bool = False,
) -> list[Field]:
    """Return `known_fields` plus an inferred field for each remaining column.

    Types are inferred across all files that have the required columns. Each inferred field is named after
    its header, sanitized with `safe_name` if `safe_names` is set. `_` is appended to resolve name collisions.
    """
    required = [field.header for field in known_fields if field.required]
    max_columns = int(
        deliveries.headers.sparkSession.conf.get(MAX_INFERRED_COLUMNS_KEY, "1000")
    )
    columns = (
        _count_type_masks(
            deliveries,
            required=required,
            ignored=[f.header for f in known_fields],
            decimal_comma=decimal_comma,
        )
        .groupBy("col_name")
        .agg(
            _infer_narrowest_type(),
            F.min(F.struct("file", "place")).alias("first_seen"),
        )
        .orderBy("first_seen")
        .take(max_columns + 1)
    )
    if len(columns) > max_columns:
        raise SourceError(
            f"the files have over {max_columns} columns; if all start with a header, raise {MAX_INFERRED_COLUMNS_KEY}"
        )
    fields = {field.name.lower(): field for field in known_fields}
    for header, data_type, _ in columns:
        name = safe_name(header) if safe_names else header
        while name.lower() in (*fields, "file_id", ""):
            name += "_"
        fields[name.lower()] = Field(
            name, header, _TYPE_PARSERS[data_type], required=False
        )
    return list(fields.values())


def _count_type_masks(
    deliveries: Deliveries,
    *,
    required: Sequence[str] = (),
    ignored: Sequence[str] = (),
    decimal_comma: bool = False,
) -> DataFrame:
    """Count values by file, column position (`place`) and type `mask`. Empty values have a null mask."""
    missing = F.array_except(F.lit(list(required)), "names")
    headers = Lookup.of(
        deliveries.column_names().where(F.size(missing) == 0).drop("header")
    )
    # `posexplode_outer` stops Catalyst from adding a non-empty filter that would split each line twice more.
    cells = deliveries.split_lines(headers).select(
        "*", F.posexplode_outer("fields").alias("place", "field")
    )
    if ignored:
        cells = cells.where(~F.get("names", "place").isin(*ignored))
    mask_counts = (
        cells.withColumn("value", unquote(F.col("field")))
        .withColumn(
            "mask",
            parsing.evaluate_once(
                _compatible_types_mask(F.col("value"), decimal_comma)
            ),
        )
        .groupBy("file", "place", "mask")
        .count()
    )
    return (
        headers.rows.select(
            "file", "file_id", F.posexplode("names").alias("place", "col_name")
        )
        .where(~F.col("col_name").isin(list(ignored)))
        .join(mask_counts, ["file", "place"], "left")
    )


def _compatible_types_mask(value: Column, decimal_comma: bool) -> Column:
    """Return the bitmask of types compatible with `value`. Checks are ordered so most values need only one or two."""
    integer_value = value.try_cast("decimal(38,0)")
    numeric_mask = (
        F.when(~value.rlike(r"^[+-]?\d++\z"), _build_type_mask("double"))
        .when(
            integer_value.between(-(2**31), 2**31 - 1),
            _build_type_mask("int bigint decimal double"),
        )
        .when(
            integer_value.between(-(2**63), 2**63 - 1),
            _build_type_mask("bigint decimal double"),
        )
        .when(integer_value.isNotNull(), _build_type_mask("decimal double"))
        .otherwise(_build_type_mask("double"))
    )
    datetime_mask = F.when(
        value.contains(":"), _build_type_mask("timestamp")
    ).otherwise(_build_type_mask("date timestamp"))
    boolean_mask = F.when(
        value.rlike(r"^(?i:true|false)\z"), _build_type_mask("boolean")
    ).otherwise(0)
    return (
        F.when(value == "", None)
        .when(value >= "A", boolean_mask)
        .when(value.rlike(r"^\d{1,9}\z"), _build_type_mask("int bigint decimal double"))
        .when(parsing.is_number(value, decimal_comma=decimal_comma), numeric_mask)
        .when(parsing.utc_time(value).isNotNull(), datetime_mask)
        .otherwise(0)
        .bitwiseOR(_build_type_mask("string"))
    )


def _build_type_mask(type_names: str) -> int:
    return sum(_TYPE_BITS[name] for name in type_names.split())


def _infer_narrowest_type() -> Column:
    """Return an aggregate expression for the narrowest type compatible with every `mask`."""
    candidates = (
        F.when(F.bit_and("mask").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    return F.coalesce(*candidates, F.lit("string")).alias("data_type")
