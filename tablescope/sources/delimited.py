"""Reading uploaded comma-separated text files stored as physical lines.

``file_lines`` holds ``(dataset_id, line_no, line)`` with the raw bytes of each
line; lines can be delivered twice.  A file is parsed entirely with DataFrame
operations, so a file holding a third of all lines is still spread over many
tasks:

1. Drop re-delivered lines (rows equal in ``(dataset_id, line_no)`` are copies).
2. Decide the encoding per file: names ending ``.csv`` are UTF-8 unless a line
   is not valid UTF-8; everything else, and every retry, is Latin-1.
3. Find record boundaries: a line ends a record when no quoted field is open
   after it.  Only a quote at the start of a field opens quoting, so each line
   tells where it leads from either state - it keeps, swaps or sets it - and
   chunked running totals combine the lines, not a whole-file window.
4. Gather the one or few lines of each record, split it into fields with a
   JVM regular expression, and unquote them.
5. The first record is the header; a record with more fields than the header,
   an unterminated quote or an empty file makes the file unreadable.

The result is a long table of cells, one per data record and header column,
which every later step (typing, cleaning, profiling, writing) consumes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import BLANK_PATTERN, MISSING_TOKENS
from tablescope.operators.running import running_max, running_sum
from tablescope.session import cut_lineage

# Possessive repeats keep these linear and free of recursion in fields of any length.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# One field, preceded by its comma: a double-quoted part (with doubled inner quotes,
# commas and line breaks) and what follows it, or a run of non-comma characters.
FIELD_PATTERN = rf',({QUOTED}[^,]*+|[^,]*+)'
# A line, read from outside quotes, whose last field opens quotes and never closes them.
OPEN_PATTERN = rf'^(?:(?:{QUOTED}[^,]*+|[^",][^,]*+|),)*+"[^"]*+(?:""[^"]*+)*+\z'
INT_PATTERN = r"^[ \t]*[+-]?[0-9]+[ \t]*$"
FLOAT_PATTERN = (r"^[ \t]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
                 r"|(?i:inf|infinity))[ \t]*$")
# Spellings a text reader accepts as booleans.
BOOLEAN_SPELLINGS = ("True", "False", "TRUE", "FALSE", "true", "false")


def unquote(field: Column) -> Column:
    """Drop the quotes around a field's quoted part and undouble those inside; what follows it stays."""
    inner = F.regexp_extract(field, rf"^({QUOTED})", 1)
    text = F.replace(F.substring(inner, F.lit(2), F.length(inner) - 2), F.lit('""'), F.lit('"'))
    return F.when(F.length(inner) > 0, F.concat(text, F.substring(field, F.length(inner) + 1, F.length(field)))).otherwise(field)


def missing_token(value: Column) -> Column:
    return value.isin(*MISSING_TOKENS)


@dataclass
class DelimitedFiles:
    """Parsed delimited uploads.

    ``files``: one row per file with ``dataset_id, csv_name, invalid_lines,
    n_fields, n_records, readable, fallback, encoding``.
    ``header``: ``dataset_id, ordinal, raw_name`` (repeated names suffixed,
    empty names ``Unnamed: k``), for every file with a header.
    ``cells``: ``dataset_id, row_no, ordinal, column_name, text, value`` for
    readable files: ``text`` is the unquoted field (null when absent from a
    short record) and ``value`` is null for missing-value tokens too.
    """

    files: DataFrame
    header: DataFrame
    cells: DataFrame


def read_delimited(lines: DataFrame, datasets: DataFrame) -> DelimitedFiles:
    distinct = lines.select("dataset_id", "line_no", "line").dropDuplicates(["dataset_id", "line_no"])
    names = datasets.select("dataset_id", F.lower(F.col("file_name")).endswith(".csv").alias("csv_name"))

    valid = F.is_valid_utf8(F.col("line").cast("string"))
    latin = F.decode(F.col("line"), "ISO-8859-1")
    per_file = distinct.groupBy("dataset_id").agg(
        F.count_if(~valid).alias("invalid_lines"),
    )
    encodings = cut_lineage(per_file.join(names, "dataset_id", "left").select(
        "dataset_id", "invalid_lines",
        F.coalesce(F.col("csv_name"), F.lit(False)).alias("csv_name"),
    ).withColumn("utf8", F.col("csv_name") & (F.col("invalid_lines") == 0)))

    text = F.when(F.col("utf8"), F.col("line").cast("string")).otherwise(latin)
    decoded = distinct.join(encodings.select("dataset_id", "utf8"), "dataset_id").select(
        "dataset_id", "line_no", text.alias("text"),
        latin.rlike(OPEN_PATTERN).cast("long").alias("after_closed"),
        F.concat(F.lit('"'), latin).rlike(OPEN_PATTERN).cast("long").alias("after_open"))
    after_closed, after_open, swaps = F.col("after_closed"), F.col("after_open"), F.col("swaps")
    swapped = running_sum(decoded.withColumn("swap", F.when(after_closed > after_open, 1).otherwise(0).cast("long")),
                          ["dataset_id"], "line_no", "swap", "swaps")
    # The last line that sets the state decides, turned by the swaps since then.
    settings = swapped.withColumn("set", F.when(after_closed == after_open,
                                                2 * F.col("line_no").cast("long") + (after_closed + swaps) % 2))
    states = cut_lineage(running_max(settings, ["dataset_id"], "line_no", "set", "last_set").select(
        "dataset_id", "line_no", "text", ((F.coalesce(F.col("last_set") % 2, F.lit(0)) + swaps) % 2 == 1).alias("open")))
    info = cut_lineage(encodings.join(
        states.groupBy("dataset_id").agg(F.max_by("open", "line_no").alias("open_quote")), "dataset_id"))
    closed = info.where(~F.col("open_quote")).select("dataset_id")
    ends = states.join(closed, "dataset_id").withColumn("is_end", (~F.col("open")).cast("long"))
    numbered = running_sum(ends, ["dataset_id"], "line_no", "is_end", "ends_through")
    numbered = numbered.withColumn("record", F.col("ends_through") - F.col("is_end"))
    records = numbered.groupBy("dataset_id", "record").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
    records = cut_lineage(records.select(
        "dataset_id", "record",
        F.regexp_extract_all(
            F.concat(F.lit(","), F.array_join(F.transform("parts", lambda p: p["text"]), "\n")),
            F.lit(FIELD_PATTERN), 1,
        ).alias("fields"),
    ))

    head = records.where(F.col("record") == 0).select(
        "dataset_id", F.size("fields").alias("n_fields"), "fields")
    body = records.where(F.col("record") > 0)
    shape = body.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max(F.size("fields")).alias("widest"),
    )
    files = (
        info.join(head.select("dataset_id", "n_fields"), "dataset_id", "left")
        .join(shape, "dataset_id", "left")
    )
    readable = (
        ~F.coalesce(F.col("open_quote"), F.lit(False))
        & F.col("n_fields").isNotNull()
        & (F.coalesce(F.col("widest"), F.lit(0)) <= F.col("n_fields"))
    )
    files = files.select(
        "dataset_id", "csv_name", "invalid_lines",
        "n_fields",
        F.coalesce(F.col("n_records"), F.lit(0)).alias("n_records"),
        readable.alias("readable"),
        (~(F.col("csv_name") & (F.col("invalid_lines") == 0) & readable)).alias("fallback"),
        F.when(F.col("csv_name") & (F.col("invalid_lines") == 0) & readable, "utf-8")
        .otherwise("latin-1").alias("encoding"),
    )

    names_raw = head.select("dataset_id", F.posexplode("fields").alias("pos", "field")).select(
        "dataset_id", "pos", unquote(F.col("field")).alias("name"))
    named = names_raw.withColumn(
        "name", F.when(F.col("name") == "", F.concat(F.lit("Unnamed: "), F.col("pos").cast("string")))
        .otherwise(F.col("name")))
    rep = F.row_number().over(Window.partitionBy("dataset_id", "name").orderBy("pos")) - 1
    header = named.withColumn("rep", rep).select(
        "dataset_id",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.when(F.col("rep") > 0, F.concat(F.col("name"), F.lit("."), F.col("rep").cast("string")))
        .otherwise(F.col("name")).alias("raw_name"),
    )

    ok = files.where("readable").select("dataset_id", "n_fields")
    rows = body.join(ok, "dataset_id").select(
        "dataset_id", F.col("record").alias("row_no"), "fields",
        F.explode(F.sequence(F.lit(1), F.col("n_fields"))).alias("ordinal"))
    field = F.element_at(F.col("fields"), F.col("ordinal"))
    cell_text = F.when(F.col("ordinal") <= F.size("fields"), unquote(field))
    cells = rows.select("dataset_id", "row_no", F.col("ordinal").cast("int").alias("ordinal"),
                        cell_text.alias("text"))
    cells = cells.join(header.withColumnRenamed("raw_name", "column_name"), ["dataset_id", "ordinal"]).select(
        "dataset_id", "row_no", "ordinal", "column_name", "text",
        F.when(~missing_token(F.col("text")), F.col("text")).alias("value"),
    )
    return DelimitedFiles(files=files, header=header, cells=cells)


def clean_value(value: Column) -> Column:
    """Cleaning of a text cell: missing tokens and blank text become null."""
    return F.when(~value.rlike(BLANK_PATTERN), value)


def infer_types(cells: DataFrame) -> DataFrame:
    """Type of every column as a text reader infers it, before cleaning.

    ``(dataset_id, ordinal, column_name, spark_type, kind)``: all integers give
    ``bigint`` where no field is missing, all other numbers ``double``, all boolean spellings ``boolean``, no
    value at all ``double``, anything else ``string``.  A boolean column with
    a missing field reads as text, so its kind is categorical.
    """
    v = F.col("value")
    agg = cells.groupBy("dataset_id", "ordinal", "column_name").agg(
        F.count(v).alias("n_values"),
        F.count(F.lit(1)).alias("n_cells"),
        F.bool_and(F.when(v.isNotNull(), v.rlike(INT_PATTERN))).alias("all_int"),
        F.bool_and(F.when(v.isNotNull(), v.rlike(FLOAT_PATTERN))).alias("all_num"),
        F.bool_and(F.when(v.isNotNull(), v.isin(*BOOLEAN_SPELLINGS))).alias("all_bool"),
    )
    t = (
        F.when(F.col("n_values") == 0, "double")
        .when(F.col("all_int") & (F.col("n_values") == F.col("n_cells")), "bigint")
        .when(F.col("all_num") | F.col("all_int"), "double")
        .when(F.col("all_bool"), "boolean")
        .otherwise("string")
    )
    kind = (
        F.when(F.col("spark_type").isin("bigint", "double"), "numeric")
        .when(F.col("spark_type") == "string", "categorical")
        .when(F.col("n_values") < F.col("n_cells"), "categorical")
        .otherwise("other")
    )
    return agg.withColumn("spark_type", t).withColumn("kind", kind).select(
        "dataset_id", "ordinal", "column_name", "spark_type", "kind")
