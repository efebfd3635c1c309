"""Reading uploaded JSON documents into tables.

``json_docs`` holds one whole document per row.  Three shapes make a table:

* an array of objects: one row per element (``row_key`` its position), one
  column per key seen;
* an object whose values are all objects: one column per outer key, one row
  per distinct inner key;
* an object whose values are all arrays: one column per key, one row per
  position, as many rows as the longest array.

Anything else, and text that is not JSON to its very end, cannot be read.  Every
document is parsed by Spark's JSON reader into ``map<string,string>`` (value
text in source key order; nested values as compact JSON) and into
``map<string,variant>`` (the JSON type of each value).  The reader would write
numbers anew, so for the text they are first put between marks, as strings.  The result is a long
table of cells; a document is one row, and the cells it yields are spread
over tasks by the following shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import BLANK_PATTERN
from tablescope.session import cut_lineage

ISO_DATE_PATTERN = (r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
                    r"(?:Z|[+-]\d{2}:?\d{2})?)?$")
NUMBER_TEXT_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"
# Column names whose values a JSON table reader tries to parse as dates.
DATE_NAME_SUFFIXES = ("_at", "_time")
DATE_NAME_PREFIX = "timestamp"
DATE_NAMES = ("modified", "date", "datetime")


# A number outside strings, with all that stands between it and the previous one.
NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Private-use character around marked numbers.
MARK = "\ue000"


@dataclass
class JsonDocs:
    """``docs``: ``dataset_id, shape, readable, n_rows, error``.
    ``cells``: ``dataset_id, row_key, row_order, column_name, col_order, value, vtype``
    for the cells present in readable documents (``vtype`` is the JSON type:
    STRING, BOOLEAN, a number type, OBJECT..., ARRAY... or VOID for null).
    """

    docs: DataFrame
    cells: DataFrame


def mark_numbers(body: Column) -> Column:
    """The document with every number as a marked string."""
    return F.regexp_replace(body, NUMBER_PATTERN, f'$1"{MARK}$2{MARK}"')


def unmark(text: Column) -> Column:
    """Text with marked numbers as they were written."""
    return F.regexp_replace(text, f'"?{MARK}"?', "")


def is_one_document(body: Column) -> Column:
    """Whether the text is one JSON value and nothing else.

    The reader stops at the end of a value, so the text is put inside an
    object and inside an array: what could close one breaks the other.
    """
    in_object = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "map<string,string>")
    in_array = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")
    return F.coalesce((F.size(in_object) == 1) & (F.size(in_array) == 1), F.lit(False))


def _entries(text_map: Column, type_map: Column):
    """Array of (key_pos, key, value, vtype) structs in source order."""
    pairs = F.arrays_zip(F.map_entries(text_map).alias("own"), F.map_values(type_map).alias("type"))
    return F.transform(
        pairs,
        lambda p, i: F.struct(
            i.alias("key_pos"), p["own"]["key"].alias("key"), p["own"]["value"].alias("value"),
            F.schema_of_variant(p["type"]).alias("vtype"),
        ),
    )


def read_json_docs(docs: DataFrame) -> JsonDocs:
    body = F.col("body")
    first = F.substring(F.ltrim(body), 1, 1)
    checked = docs.select("dataset_id", F.when(is_one_document(body), body).alias("body"))
    parsed = checked.select(
        "dataset_id",
        first.alias("first"),
        F.from_json(mark_numbers(body), "array<map<string,string>>").alias("arr_s"),
        F.from_json(body, "array<map<string,variant>>").alias("arr_v"),
        F.from_json(mark_numbers(body), "map<string,string>").alias("obj_s"),
        F.from_json(body, "map<string,variant>").alias("obj_v"),
    )
    outer_types = F.transform(F.map_values(F.col("obj_v")), lambda v: F.schema_of_variant(v))
    n_outer = F.size(F.map_keys(F.col("obj_s")))
    all_obj = F.forall(outer_types, lambda t: t.startswith("OBJECT"))
    all_arr = F.forall(outer_types, lambda t: t.startswith("ARRAY"))
    shape = (
        F.when((F.col("first") == "[") & F.col("arr_s").isNotNull(), "records")
        .when((F.col("first") == "{") & F.col("obj_s").isNotNull() & (n_outer > 0) & all_obj, "columns")
        .when((F.col("first") == "{") & F.col("obj_s").isNotNull() & (n_outer > 0) & all_arr, "arrays")
    )
    error = (
        F.when(F.col("arr_s").isNull() & F.col("obj_s").isNull(), "the document is not valid JSON")
        .otherwise("the document is neither an array of objects, an object of objects "
                   "nor an object of arrays")
    )
    typed = parsed.withColumn("shape", shape).withColumn("error", F.when(F.col("shape").isNull(), error))
    longest = F.array_max(F.transform(F.map_values(F.col("obj_s")), lambda x: F.json_array_length(x)))
    typed = typed.withColumn(
        "doc_rows",
        F.when(F.col("shape") == "records", F.size("arr_s")).when(F.col("shape") == "arrays", longest))

    # Array of records.
    rec = typed.where(F.col("shape") == "records").select(
        "dataset_id", F.posexplode(F.arrays_zip("arr_s", "arr_v")).alias("pos", "pair"))
    rec_cells = rec.select(
        "dataset_id", F.col("pos").alias("row_order"),
        F.inline(_entries(F.col("pair.arr_s"), F.col("pair.arr_v"))),
    ).select("dataset_id", F.col("row_order").cast("string").alias("row_key"),
             "row_order", F.col("key").alias("column_name"), F.col("key_pos").alias("col_order"),
             "value", "vtype")

    # Object of columns (objects or arrays).
    outer = typed.where(F.col("shape").isin("columns", "arrays")).select(
        "dataset_id", "shape", F.inline(_entries(F.col("obj_s"), F.col("obj_v"))))
    by_key = outer.where(F.col("shape") == "columns").select(
        "dataset_id", F.col("key").alias("column_name"), F.col("key_pos").alias("col_order"),
        F.inline(_entries(F.from_json("value", "map<string,string>"),
                          F.from_json(unmark(F.col("value")), "map<string,variant>"))),
    )
    key_rank = Window.partitionBy("dataset_id", "key")
    by_key = by_key.select(
        "dataset_id", F.col("key").alias("row_key"),
        F.min(F.struct("col_order", "key_pos")).over(key_rank).alias("first_seen"),
        "column_name", "col_order", "value", "vtype",
    )
    row_order = F.dense_rank().over(Window.partitionBy("dataset_id").orderBy("first_seen")) - 1
    obj_cells = by_key.select("dataset_id", "row_key", row_order.cast("int").alias("row_order"),
                              "column_name", "col_order", "value", "vtype")
    by_pos = outer.where(F.col("shape") == "arrays").select(
        "dataset_id", F.col("key").alias("column_name"), F.col("key_pos").alias("col_order"),
        F.posexplode(F.arrays_zip(F.from_json("value", "array<string>").alias("s"),
                                  F.from_json(unmark(F.col("value")), "array<variant>").alias("v"))).alias("pos", "pair"),
    )
    arr_cells = by_pos.select(
        "dataset_id", F.col("pos").cast("string").alias("row_key"), F.col("pos").alias("row_order"),
        "column_name", "col_order", F.col("pair.s").alias("value"),
        F.schema_of_variant(F.col("pair.v")).alias("vtype"),
    )
    cells = rec_cells.unionByName(obj_cells).unionByName(arr_cells)
    cells = cells.withColumn("row_order", F.col("row_order").cast("int")).withColumn(
        "col_order", F.col("col_order").cast("int"))
    # Column order: first appearance over the rows of the document.
    first_col = cells.groupBy("dataset_id", "column_name").agg(
        F.min(F.struct("row_order", "col_order")).alias("seen"))
    ordinal = F.row_number().over(Window.partitionBy("dataset_id").orderBy("seen")).cast("int")
    ordered = first_col.select("dataset_id", "column_name", ordinal.alias("ordinal"))
    cells = cut_lineage(cells.drop("col_order").join(ordered, ["dataset_id", "column_name"]).select(
        "dataset_id", "row_key", "row_order", "ordinal", "column_name",
        F.when(F.col("vtype") == "STRING", F.col("value")).otherwise(unmark(F.col("value"))).alias("value"), "vtype"))

    n_rows = cells.groupBy("dataset_id").agg(F.max("row_order").alias("last_row"))
    docs_out = typed.select("dataset_id", "shape", "error", "doc_rows").join(n_rows, "dataset_id", "left")
    docs_out = docs_out.select(
        "dataset_id", "shape", F.col("shape").isNotNull().alias("readable"),
        F.when(F.col("shape").isNotNull(),
               F.coalesce(F.col("doc_rows"), F.col("last_row") + 1, F.lit(0))).cast("long").alias("n_rows"),
        "error",
    )
    return JsonDocs(docs=cut_lineage(docs_out), cells=cells)


def is_number_type(vtype: Column) -> Column:
    return vtype.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | vtype.startswith("DECIMAL")


def cell_missing(value: Column, vtype: Column) -> Column:
    """JSON null, or a string that is empty or whitespace-only."""
    return (vtype == "VOID") | value.isNull() | ((vtype == "STRING") & value.rlike(BLANK_PATTERN))


def infer_kinds(docs: JsonDocs) -> DataFrame:
    """``(dataset_id, ordinal, column_name, kind, nested)`` for every column of every readable document.

    A column that holds an object or an array is categorical and ``nested``.
    """
    c = docs.cells
    v, t = F.col("value"), F.col("vtype")
    present = (t != "VOID") & v.isNotNull()
    name = F.lower(F.col("column_name"))
    date_name = (name.endswith(DATE_NAME_SUFFIXES[0]) | name.endswith(DATE_NAME_SUFFIXES[1])
                 | name.startswith(DATE_NAME_PREFIX) | name.isin(*DATE_NAMES))
    agg = c.groupBy("dataset_id", "ordinal", "column_name").agg(
        F.count_if(present).alias("n_values"),
        F.bool_and(F.when(present, (t == "STRING") & v.rlike(ISO_DATE_PATTERN))).alias("all_dates"),
        F.bool_and(F.when(present, is_number_type(t) | ((t == "STRING") & v.rlike(NUMBER_TEXT_PATTERN))))
        .alias("all_numbers"),
        F.bool_and(F.when(present, t == "BOOLEAN")).alias("all_bools"),
        F.bool_or(F.when(present, t.startswith("OBJECT") | t.startswith("ARRAY"))).alias("any_nested"),
    )
    rows = docs.docs.select("dataset_id", "n_rows")
    agg = agg.join(rows, "dataset_id")
    kind = (
        F.when(F.col("n_values") == 0, "numeric")
        .when(F.col("any_nested"), "categorical")
        .when(date_name & F.col("all_dates"), "other")
        .when(F.col("all_numbers"), "numeric")
        .when(F.col("all_bools") & (F.col("n_values") == F.col("n_rows")), "other")
        .when(F.col("all_bools"), "numeric")
        .otherwise("categorical")
    )
    return agg.select("dataset_id", "ordinal", "column_name", kind.alias("kind"), F.coalesce("any_nested", F.lit(False)).alias("nested"))
