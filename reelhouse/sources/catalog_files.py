"""Landed catalogue CSV files: landing bodies as files and parsing them into records.

Parsing follows the usual CSV rules: the first record is the header, a
leading byte-order mark is dropped, records end at LF or CRLF outside
quotes, fields split at commas, and a field in double quotes may hold commas,
line breaks and doubled quotes.  An empty field or a missing-value token,
quoted or not, is null.

Files of one landing area may have different headers (reordered, extra or
missing columns) and ragged records, so a fixed positional schema does not
fit.  Instead each file is read whole and split into records and fields with
regular expressions evaluated by Spark, one task per file and no shuffle.
Fields beyond the header are kept as ``_extra_1``, ``_extra_2``, ...
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import NULL_TOKENS
from reelhouse.sources.partitions import child_names

# A quoted field: quote, any run of non-quotes or doubled quotes, quote.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# Text up to a comma or a line end; a carriage return alone ends no line, and a quote within the text is one of its characters.
_PLAIN = r'[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_ONE = r'(?:' + _QUOTED + r')?+' + _PLAIN
# One record: fields between commas, then a line end or the end.
_RECORD = r'(' + _ONE + r'(?:,' + _ONE + r')*+)(?:\r\n|\n|\z)'
# One field: quoted or plain, then a comma or the end of the record.
_FIELD = r'(' + _QUOTED + r'|[^,]*+)(,|\z)'


def land_files(files: DataFrame, folder: str, key: str = "file_id", body: str = "body") -> str:
    """Write every ``body`` as its own text file under ``folder/<key>=<value>/``.

    Files are grouped by key before writing, so each delivery becomes exactly
    one file whatever the input partitioning.
    """
    (files.select(key, body).repartition(key)
     .write.mode("overwrite").partitionBy(key).text(folder))
    return folder


def land_new_files(files: DataFrame, folder: str) -> str:
    """Land the bodies whose ``file_id`` has no file in ``folder`` yet."""
    spark = files.sparkSession
    new = files
    if any(name.startswith("file_id=") for name in child_names(spark, folder)):
        landed = spark.read.format("binaryFile").load(folder).select(F.col("file_id").cast("bigint"))
        new = files.join(landed, "file_id", "left_anti")
    new.select("file_id", "body").repartition("file_id").write.mode("append").partitionBy("file_id").text(folder)
    return folder


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed files whole: one row per file with its key and ``body``."""
    files = spark.read.text(folder, wholetext=True).withColumnRenamed("value", "body")
    # Spark guesses the type of a key from the folder names.
    return files.withColumn("file_id", F.col("file_id").cast("bigint")) if "file_id" in files.columns else files


def split_records(body: Column) -> Column:
    """Array of the non-blank records of a CSV text, header first, BOM removed."""
    text = F.regexp_replace(body, r"^\x{FEFF}", "")
    records = F.regexp_extract_all(text, F.lit(_RECORD), 1)
    return F.filter(records, lambda r: r != F.lit(""))


def split_fields(record: Column) -> Column:
    """Array of the raw fields of one record, quotes still in place."""
    fields = F.regexp_extract_all(record, F.lit(_FIELD), 1)
    ends = F.regexp_extract_all(record, F.lit(_FIELD), 2)
    return F.slice(fields, 1, F.array_position(ends, F.lit("")).cast("int"))


def _strip_quotes(field: Column) -> Column:
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.regexp_replace(inner, '""', '"')


def field_values(record: Column, null_tokens=NULL_TOKENS) -> Column:
    """Parsed field values of one record: unquoted, with missing-value tokens as null."""
    tokens = F.array(*[F.lit(t) for t in null_tokens])
    return F.transform(split_fields(record), lambda f: _null_token(_unquote(f), tokens))


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, _strip_quotes(field)).otherwise(field)


def _null_token(value: Column, tokens: Column) -> Column:
    return F.when(~F.array_contains(tokens, value), value)


def parse_files(files: DataFrame, key: str = "file_id", body: str = "body",
                null_tokens=NULL_TOKENS) -> DataFrame:
    """One row per data record: ``(key, record_no, header, fields)``.

    ``header`` is the array of header names as written; ``fields`` the parsed
    values of the record (it may be shorter or longer than the header).  Files
    without any record still yield no rows here; see :func:`file_headers`.
    """
    records = split_records(F.col(body))
    with_header = files.select(
        F.col(key), records.alias("_records"),
    ).select(
        key, F.transform(split_fields(F.try_element_at(F.col("_records"), F.lit(1))), _unquote).alias("header"),
        F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0))).alias("_data"),
    )
    return with_header.select(
        key, "header", F.posexplode("_data").alias("_pos", "_record")
    ).select(
        key, (F.col("_pos") + 1).cast("bigint").alias("record_no"), "header",
        field_values(F.col("_record"), null_tokens).alias("fields"),
    )


def file_headers(files: DataFrame, key: str = "file_id", body: str = "body") -> DataFrame:
    """Header names and record count of every file: ``(key, header, n_records)``."""
    records = split_records(F.col(body))
    return files.select(
        key,
        F.transform(split_fields(F.try_element_at(records, F.lit(1))), _unquote).alias("header"),
        F.greatest(F.size(records) - 1, F.lit(0)).cast("bigint").alias("n_records"),
    )


def header_names(files: DataFrame, key: str = "file_id", body: str = "body") -> DataFrame:
    """Header names of every file, ``(key, header)``, read from its first record alone."""
    first = F.regexp_extract(F.col(body), r"\A\x{FEFF}?(?:\r?\n)*+" + _RECORD, 1)
    return files.select(key, F.transform(split_fields(first), _unquote).alias("header"))


def long_records(parsed: DataFrame, key: str = "file_id") -> DataFrame:
    """Every record cell: ``(key, record_no, column, value)``.

    Short records give null for their missing columns; fields beyond the
    header appear under ``_extra_1``, ``_extra_2``, ...
    """
    width = F.greatest(F.size("header"), F.size("fields"))
    cells = F.transform(
        F.sequence(F.lit(1), width),
        lambda i: F.struct(
            F.when(i <= F.size("header"), F.try_element_at(F.col("header"), i))
            .otherwise(F.concat(F.lit("_extra_"), (i - F.size("header")).cast("string"))).alias("column"),
            F.try_element_at(F.col("fields"), i).alias("value"),
        ),
    )
    return parsed.select(key, "record_no", F.explode(cells).alias("c")).select(
        key, "record_no", "c.column", "c.value")


def named_columns(parsed: DataFrame, columns, key: str = "file_id") -> DataFrame:
    """Records as rows with the given columns looked up by header name (null if absent)."""
    def pick(name):
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("fields"), pos)).alias(name)
    return parsed.select(key, "record_no", *[pick(c) for c in columns],
                         (F.size("fields") > F.size("header")).alias("_too_long"))
