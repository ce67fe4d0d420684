"""CSV text to records and fields, as Spark expressions and windows.

The dialect: comma-separated; a field may be double-quoted, with doubled
quotes inside, and then may hold commas and line breaks; records end at CRLF
or LF; a leading U+FEFF is dropped; the first record is the header and empty
lines are not records.  Each record keeps the 1-based physical line where it
starts, which Spark's CSV reader cannot report.

A line break ends a record only when the quotes before it are balanced, so
lines are numbered with ``posexplode``, a running quote parity per file marks
where records start, and the lines of one record are joined back.  Lines of
one file meet in one task, which is no larger than the file's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A field starts at the beginning of the record or right after a comma: a
# quoted field (doubled quotes inside) or a run of non-comma characters.
FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,]*+)'

# A record runs to the first line break outside quotes, or to the end.
RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+(?:"|\z))*+'


def raw_records(text: Column) -> Column:
    """A file's text cut into records with their line ends, blank lines too;
    joined together they are the text again."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN + r"(?:\n|\z)"), 0)


def record_text(raw: Column) -> Column:
    """A record without its line end."""
    return F.regexp_replace(raw, r"\r?\n?\z", "")


def first_record(text: Column) -> Column:
    """The first record that is not a blank line; empty if there is none."""
    return record_text(F.regexp_extract(text, rf"\A(?:\r?\n)*+({RECORD_PATTERN})", 1))


def csv_line(values: Column) -> Column:
    """Values as one CSV record without a line end; a null is an empty field,
    and a single null is quoted since a blank line is no record."""
    def quoted(v: Column) -> Column:
        return F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    line = F.array_join(F.transform(values, lambda v: F.when(
        v.rlike('[",\r\n\ufeff]'), quoted(v)).otherwise(F.coalesce(v, F.lit("")))), ",")
    return F.when(line == "", F.lit('""')).otherwise(line)


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, "^\ufeff", "")


def unquote(field: Column) -> Column:
    """Field text as written, without its enclosing quotes; empty is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def split_fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1), unquote)


def file_records(files: DataFrame, key: str = "path", content: str = "content", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per CSV record of every file.

    Columns: ``key``, the ``carry`` columns, ``line`` (where the record starts),
    ``fields`` (array of values, null for empty), ``is_header`` and ``header``
    (the file's header fields, an empty name as an empty text).
    """
    # Cluster files by key before splitting them into lines: the line window
    # needs that clustering anyway, so the shuffle moves the same bytes, and
    # the splitting runs in every shuffle partition instead of in the few
    # tasks that read the listing.
    lines = files.select(key, *carry, content).repartition(key).select(
        key, *carry, F.posexplode(F.split(strip_bom(F.col(content)), "\n", -1)).alias("pos", "raw")
    ).select(
        key, *carry, (F.col("pos") + 1).cast("int").alias("line"), "raw",
        (F.length("raw") - F.length(F.replace(F.col("raw"), F.lit('"'), F.lit("")))).alias("quotes"),
    )
    by_line = Window.partitionBy(key).orderBy("line")
    quotes_before = F.coalesce(F.sum("quotes").over(by_line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = lines.withColumn("starts", (quotes_before % 2) == 0)
    numbered = starts.withColumn(
        "record", F.sum(F.col("starts").cast("int")).over(by_line.rowsBetween(Window.unboundedPreceding, 0))
    )
    joined = numbered.groupBy(key, "record").agg(
        *[F.first(c).alias(c) for c in carry],
        F.min("line").alias("line"),
        F.sort_array(F.collect_list(F.struct("line", "raw"))).alias("_parts"),
    )
    text = F.regexp_replace(F.array_join(F.transform("_parts", lambda p: p["raw"]), "\n"), "\r$", "")
    records = joined.select(key, *carry, "line", text.alias("text")).where(F.col("text") != "")
    by_record = Window.partitionBy(key).orderBy("line")
    first_line = F.min("line").over(Window.partitionBy(key))
    fields = split_fields(F.col("text"))
    return records.select(
        key, *carry, "line", fields.alias("fields"), (F.col("line") == first_line).alias("is_header")
    ).withColumn(
        "header", F.first(F.when(F.col("is_header"), F.transform("fields", lambda f: F.coalesce(f, F.lit("")))), ignorenulls=True).over(
            by_record.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
    )


def field_of(header: Column, fields: Column, name: str) -> Column:
    """The value under header column ``name``; null when the header lacks it
    or the record is too short for it."""
    pos = F.array_position(header, F.lit(name))
    return F.when((pos > 0) & (pos <= F.size(fields)), F.try_element_at(fields, F.greatest(pos, F.lit(1)).cast("int")))
