"""The monthly figures printed in report tables, held against the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_unicode

# Each measure with the column names that print it, in lower case, and its column in the monthly sales.
MEASURES = {
    "revenue": (["revenue"], "revenue"),
    "invoices": (["invoices"], "invoices_count"),
    "items": (["items", "items sold"], "items_sold"),
}


def _cells(line: Column) -> Column:
    """The texts between the bars of a table line, without white space around them."""
    parts = F.split(line, "\\|")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0))), strip_unicode)


def table_lines(chunks: DataFrame) -> DataFrame:
    """Every line of a Markdown table with its cells and the lower-cased cells of the table's first line.

    A table is a run of lines that start with a bar. Lines of repeated chunks all come back.
    """
    lines = chunks.select(
        "source", "chunk_pos", "section", F.xxhash64("content").alias("text"), F.posexplode(F.split("content", "\n")).alias("line_no", "line"))
    chunk = ["source", "chunk_pos", "text"]
    in_table = F.startswith(F.col("line"), F.lit("|"))
    numbered = lines.withColumn("table", F.count_if(~in_table).over(Window.partitionBy(*chunk).orderBy("line_no"))).where(in_table)
    head = F.first("line").over(Window.partitionBy(*chunk, "table").orderBy("line_no"))
    return numbered.select(
        "source", "chunk_pos", "section", (F.col("line_no") + 1).alias("line_no"), _cells(F.col("line")).alias("cells"),
        F.transform(_cells(head), F.lower).alias("names"))


def report_figures(chunks: DataFrame) -> DataFrame:
    """Each monthly figure that a table starting with a Month column prints; ``printed`` is null unless it is a number."""
    month = F.get("cells", F.lit(0))
    rows = table_lines(chunks.where(F.lower("content").contains("month"))).where((F.get("names", F.lit(0)) == "month") & month.rlike("^[0-9]{4}-(0[1-9]|1[0-2])$"))
    place = lambda names: F.array_min(F.filter(F.transform(F.array(*map(F.lit, names)), lambda n: F.array_position("names", n)), lambda at: at > 0))
    figures = F.array(*(F.struct(F.lit(m).alias("measure"), place(names).alias("at")) for m, (names, _) in MEASURES.items()))
    each = rows.withColumn("figure", F.explode(F.filter(figures, lambda f: f["at"].isNotNull())))
    plain = F.regexp_replace(F.get("cells", (F.col("figure.at") - 1).cast("int")), "[£,]", "")
    return each.select(
        "source", "chunk_pos", "section", "line_no", F.make_timestamp(F.substring(month, 1, 4).cast("int"), F.substring(month, 6, 2).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("sale_month"),
        "figure.measure", F.when(plain.rlike("^-?[0-9]+([.][0-9]+)?$"), plain.cast("double")).alias("printed"))


def check_figures(chunks: DataFrame, monthly: DataFrame) -> DataFrame:
    """Every printed monthly figure with the warehouse's own (``actual``), and whether the two agree."""
    wide = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("actual")) for m, (_, c) in MEASURES.items()))
    known = monthly.select("sale_month", F.inline(wide))
    agree = F.coalesce(F.col("printed") == F.col("actual"), F.lit(False))
    return report_figures(chunks).join(known, ["sale_month", "measure"], "left").select(
        "source", "chunk_pos", "section", "line_no", "sale_month", "measure", "printed", "actual", agree.alias("correct"))
