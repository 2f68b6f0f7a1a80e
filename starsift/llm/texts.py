"""Shared helpers for document rows, word tokenization and duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII whitespace, for use inside a regex character class. A word is a run of any other characters.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def fingerprint(content: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256 hash, used as the key for matching duplicates."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def row_key() -> Column:
    """Return a composite key that distinguishes documents even when ids are null or duplicated.

    Only rows with the same id and text share a key.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        fingerprint(text_or_empty()).alias("fingerprint"),
    )


def nest_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct alongside the given working columns to avoid name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unnest_with_text(rows: DataFrame, text_col: str) -> DataFrame:
    """Flatten the ``row`` struct, updating ``text`` (and ``n_chars``, if present) where ``text_col`` is not null."""
    row_schema = rows.schema["row"].dataType
    row = F.col("row").withField("text", F.coalesce(text_col, "row.text"))
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars",
            F.coalesce(
                F.length(text_col).cast(row_schema["n_chars"].dataType), "row.n_chars"
            ),
        )
    return rows.select(row.alias("row")).select("row.*")
