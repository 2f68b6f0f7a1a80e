"""Read and write CSV with headers, preserving arbitrary review text in a format that spreadsheets and pandas parse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StructType,
)

from starsift.functions.dates import parse_date
from starsift.functions.text import file_slug, has_text

# Spark's defaults would escape quotes with backslashes and trim leading and trailing whitespace.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": 1_000_000,
}

# Without charToEscapeQuoteEscaping, NUL characters are dropped from quoted fields.
READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": False,
}

# File name length limit in bytes, and the characters Spark escapes as %XX in partition directory names.
_MAX_NAME_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
# Slugs are lowercase, so this prefix cannot collide with one.
_DIGEST_PREFIX = "SHA256-"

# Spark's cast alone would also accept "1d", "2f" and hexadecimal.
_NUMBER_PATTERN = (
    r"(?i)^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity|nan)\s*\z"
)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write the rows as CSV files with headers, overwriting the directory at ``path``."""
    rows.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV with headers as strings. Only empty fields are null, since "N/A" and "null" are valid user input."""
    return spark.read.options(**READ_OPTIONS, recursiveFileLookup=True).csv(path)


def cast_csv_field(text: Column, data_type: DataType) -> Column:
    """Cast a CSV field to ``data_type``, returning null on failure. Integers may be written as ``5.0``."""
    if isinstance(data_type, IntegralType):
        return F.coalesce(
            text.try_cast(data_type),
            F.regexp_replace(text, r"\.0*\z", "").try_cast(data_type),
        )
    if isinstance(data_type, ArrayType):
        return F.from_json(text, data_type)
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def cast_to_schema(
    raw_df: DataFrame, schema: StructType, checked_cols: Sequence[str]
) -> DataFrame:
    """Cast string columns to ``schema``, replace NaN with null, and append ``bad_field`` and ``original``.

    ``bad_field`` names the first of ``checked_cols`` with a non-null value that fails to cast. Dates in those columns
    must have no time component. For invalid rows, ``original`` holds the raw values of the checked columns.
    """
    values = {
        field.name: cast_csv_field(F.col(field.name).cast("string"), field.dataType)
        for field in schema
    }
    for name in checked_cols:
        if isinstance(schema[name].dataType, DateType):
            values[name] = F.when(F.length(name) == len("YYYY-MM-DD"), values[name])
    bad_field = F.coalesce(
        *(
            F.when(F.isnotnull(name) & F.isnull(values[name]), name)
            for name in checked_cols
        )
    )
    for name in schema.names:
        if isinstance(schema[name].dataType, FractionalType):
            values[name] = F.nanvl(values[name], F.lit(None).cast("double"))
    return raw_df.select(
        *(value.alias(name) for name, value in values.items()),
        bad_field.alias("bad_field"),
        F.when(bad_field.isNotNull(), F.struct(*checked_cols)).alias("original"),
    )


def write_per_bank(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV partitioned by bank as ``bank_slug=<slug>``. Rows without a bank are dropped.

    Sorting by slug and ``ingest_seq`` keeps small banks in few files and splits large ones across range partitions.
    Spark escapes slashes in directory names. A slug is replaced by its SHA-256 digest only if it is too long or
    contains NUL; it can still be derived from the ``bank`` column.
    """
    slug = file_slug("bank")
    name_bytes = (
        len("bank_slug=")
        + F.octet_length(slug)
        + 2 * F.regexp_count(slug, F.lit(_ESCAPED_CHARS_PATTERN))
    )
    is_invalid_name = (name_bytes > _MAX_NAME_BYTES) | slug.contains("\0")
    digest = F.concat(F.lit(_DIGEST_PREFIX), F.sha2(slug, 256))
    (
        rows.where(has_text("bank"))
        .withColumn("bank_slug", F.when(is_invalid_name, digest).otherwise(slug))
        .orderBy("bank_slug", "ingest_seq")
        .write.mode("overwrite")
        .options(**WRITE_OPTIONS, partitionOverwriteMode="static")
        .partitionBy("bank_slug")
        .csv(folder)
    )


def read_per_bank(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_per_bank` with its ``bank_slug`` partition column, restoring hashed slugs."""
    rows = (
        spark.read.schema(StructType([*schema]).add("bank_slug", "string"))
        .options(**READ_OPTIONS)
        .csv(folder)
    )
    slug = F.col("bank_slug")
    return rows.withColumn(
        "bank_slug",
        F.when(slug.startswith(_DIGEST_PREFIX), file_slug("bank")).otherwise(slug),
    )
