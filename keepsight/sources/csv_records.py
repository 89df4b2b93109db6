"""Parse CSV text (RFC 4180) into one row per record, with its file path, position and header.

Spark's CSV reader assumes one column order for all files, can't distinguish extra fields from
missing ones, and doesn't number records. Ingestion needs all three capabilities, so `RECORD_PATTERN`
defines record boundaries for every file, regardless of its location or size.

Records are processed in chunks: rows of `file_path`, `delivered_at`, `header_text`, and the `texts`
of consecutive records starting at `first_position`. A file's header is at position 0.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode_outer,
    expr,
    get,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from keepsight.core.runtime import materialize
from keepsight.core.skew import lookup_join
from keepsight.functions.arithmetic import sum_preceding
from keepsight.functions.coercion import to_integer, to_real
from keepsight.functions.names import quote_identifier

# Null markers commonly written by data tools.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

RECORDS_PER_CHUNK = 2000

# A field is quoted only if it starts with a quote that is closed within this many characters.
# Any other quote is a literal, so an unmatched quote can't consume the rest of the file.
MAX_QUOTED_LENGTH = 8 * 1024**2

_QUOTED_PATTERN = rf'"(?:[^"]|""){{0,{MAX_QUOTED_LENGTH}}}+"'
RECORD_PATTERN = rf'(?:(?<![^,\n]){_QUOTED_PATTERN}|[^"\r\n]++|"|\r(?!\n))++'
QUOTED_FIELD_PATTERN = rf"(?<![^,]){_QUOTED_PATTERN}"
_FIELD_PATTERN = rf"({_QUOTED_PATTERN}[^,]*+|[^,]*+),"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

_VALUE_TYPES = ("bigint", "double", "boolean", "string")


def extract_record_texts(file_text: Column) -> Column:
    """Split a file's text into an array of raw records, starting with the header."""
    return regexp_extract_all(
        regexp_replace(file_text, _BYTE_ORDER_MARK, ""), lit(RECORD_PATTERN), 0
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _fields(record: Column) -> Column:
    parsed_fields = transform(
        regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1), _unquote
    )
    return when(record.contains('"'), parsed_fields).otherwise(split(record, ","))


def _count_separators(record: Column) -> Column:
    stripped = when(
        record.contains('"'), regexp_replace(record, QUOTED_FIELD_PATTERN, "")
    ).otherwise(record)
    return octet_length(stripped) - octet_length(replace(stripped, lit(",")))


def _with_header(chunks: DataFrame) -> DataFrame:
    """Add the parsed `header`, using a generator so it is evaluated once per chunk rather than per record."""
    return chunks.withColumn(
        "header", explode_outer(array(_fields(col("header_text"))))
    )


def _well_formed_texts() -> Column:
    """Filter a chunk's `texts` to data records that have no more fields than the header."""
    start = col("first_position")
    return F.filter(
        "texts",
        lambda text, offset: (start + offset > 0)
        & (_count_separators(text) < size("header")),
    )


def _explode_records(chunks: DataFrame) -> DataFrame:
    """Explode `texts` into one row per record, with its `record_text`, `offset` in the chunk and `fields`."""
    # posexplode_outer stops the optimizer from splitting every file a second time just to filter out empty ones.
    records = chunks.select(
        "*", posexplode_outer("texts").alias("offset", "record_text")
    ).filter("offset IS NOT NULL")
    return records.withColumn("fields", _fields(col("record_text"))).drop(
        "texts", "header_text"
    )


def parse_records(chunks: DataFrame) -> DataFrame:
    """Parse chunks into one row per record, with `position`, `record_text`, `fields`, `header` and `is_header`."""
    position = col("first_position") + col("offset")
    records = _explode_records(_with_header(chunks)).withColumns(
        {"position": position, "is_header": position == 0}
    )
    return records.drop("first_position", "offset")


def nullify_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace the `NULL_VALUES` markers with null in the given string columns."""
    null_values = ", ".join(f"'{marker}'" for marker in NULL_VALUES)
    return df.withColumns(
        {
            name: expr(
                f"if({quote_identifier(name)} IN ({null_values}), NULL, {quote_identifier(name)})"
            )
            for name in columns
        }
    )


def get_field(name: str) -> Column:
    """Return a field's text by column name, or null if it is missing from the header or the record."""
    return get("fields", array_position("header", name).cast("int") - 1)


def is_malformed() -> Column:
    """Check whether a record has more fields than its header. Missing trailing fields are allowed.

    Counts the commas outside quotes, because filtering on `fields` would parse each record again.
    """
    return _count_separators(col("record_text")) >= size("header")


def is_well_formed() -> Column:
    """Check whether a record can be loaded, meaning it is neither a header nor malformed."""
    return ~col("is_header") & ~is_malformed()


def infer_narrowest_type(value: Column) -> Column:
    """Aggregate to the first of empty, bigint, double, boolean and string that fits all non-null values."""
    match_counts = {
        "bigint": count(to_integer(value)),
        "double": count(to_real(value)),
        "boolean": count_if(value.rlike(r"(?i)\A(?:true|false)\z")),
    }
    inferred_type = when(count(value) == 0, "empty")
    for dtype, match_count in match_counts.items():
        inferred_type = inferred_type.when(match_count == count(value), dtype)
    return inferred_type.otherwise("string")


def _explode_cells(records: DataFrame) -> DataFrame:
    cells = records.select(
        "*", posexplode_outer("header").alias("index", "column_name")
    )
    raw_cells = cells.withColumns(
        {"field_no": col("index") + 1, "field_text": get("fields", "index")}
    )
    return nullify_missing(raw_cells, ["field_text"])


def preview(first_chunks: DataFrame, record_count: int) -> DataFrame:
    """Return the first well-formed records from each file's first chunk, with one row per record and column."""
    head = _with_header(first_chunks).withColumn(
        "texts", F.slice(_well_formed_texts(), 1, record_count)
    )
    record_no = (col("offset") + 1).alias("record_no")
    return _explode_cells(_explode_records(head)).select(
        "file_path", record_no, "field_no", "column_name", "field_text"
    )


def infer_schemas(records: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its well-formed records."""
    return (
        _explode_cells(records.withColumn("is_data", is_well_formed()))
        .withColumn("value", when(col("is_data"), col("field_text")))
        .groupBy("file_path", "field_no", "column_name")
        .agg(
            infer_narrowest_type(col("value")).alias("inferred_type"),
            count("value").alias("value_count"),
            (count_if("is_data") - count("value")).alias("missing_count"),
        )
    )


def typed_cells(chunks: DataFrame) -> DataFrame:
    """Return one row per field of each well-formed record, cast into the `<type>_value` of its `inferred_type`.

    This long format lets files with different schemas share one table. `record_no` numbers a file's
    well-formed records from 1. It needs only one count per chunk, so large files stay distributed across tasks.
    """
    chunks = materialize(chunks, long_rows=True)
    sorted_fields = sort_array(collect_list(struct("field_no", "inferred_type")))
    types = (
        infer_schemas(parse_records(chunks))
        .groupBy("file_path")
        .agg(sorted_fields["inferred_type"].alias("types"))
    )

    valid_chunks = _with_header(chunks).withColumn("texts", _well_formed_texts())
    file_window = Window.partitionBy("file_path").orderBy("first_position")
    counts = valid_chunks.select(
        "file_path", "first_position", size("texts").alias("records")
    )
    chunk_offsets = counts.withColumn(
        "records_before", sum_preceding("records", file_window)
    ).join(types, "file_path")

    records = _explode_records(
        lookup_join(
            valid_chunks, materialize(chunk_offsets), "file_path", "first_position"
        )
    )
    cell_type = get("types", "index")
    return _explode_cells(records).select(
        "file_path",
        (col("records_before") + col("offset") + 1).alias("record_no"),
        "field_no",
        "column_name",
        cell_type.alias("inferred_type"),
        *(
            when(cell_type == dtype, col("field_text").try_cast(dtype)).alias(
                f"{dtype}_value"
            )
            for dtype in _VALUE_TYPES
        ),
    )


def typed_table(chunks: DataFrame) -> DataFrame:
    """Return one file's well-formed records with its column names and inferred types. All-null columns are strings."""
    records = parse_records(materialize(chunks, long_rows=True))
    columns = infer_schemas(records).orderBy("field_no").collect()
    ordinals = [str(index) for index in range(len(columns))]
    raw_df = records.filter(is_well_formed()).select(
        *(get("fields", int(ordinal)).alias(ordinal) for ordinal in ordinals)
    )
    types = [
        column.inferred_type if column.inferred_type in _VALUE_TYPES else "string"
        for column in columns
    ]
    typed_columns = (
        col(ordinal).try_cast(dtype)
        for ordinal, dtype in zip(ordinals, types, strict=True)
    )
    return (
        nullify_missing(raw_df, ordinals)
        .select(*typed_columns)
        .toDF(*(column.column_name for column in columns))
    )
