"""The tables of a corpus, and the steps that all operators share: reading texts and applying a decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronopanel.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
PAGES = Table("pages", "page_id bigint, url string, html string")


def select_texts(docs: DataFrame, *others: Column | str) -> DataFrame:
    """`doc_id`, a `text` that is never null, and `others`, for the rows that have an id."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"), text, *others
    )


def select_valid_texts(docs: DataFrame, *others: Column | str) -> DataFrame:
    """`texts_of` with invalid UTF-8 replaced, for operators that hand parts of a text back as strings."""
    return select_texts(docs, *others).withColumn("text", F.make_valid_utf8("text"))


def total_text_bytes(texts: DataFrame) -> int:
    """The size of all texts together. This runs a job."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def filter_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of `docs`, unchanged, whose `doc_id` is in `kept`."""
    ids = kept.select(F.col("doc_id").alias("kept_id"))
    return docs.join(ids, F.col("doc_id") == ids["kept_id"], "left_semi")


def pack_rows(docs: DataFrame, *others: Column) -> DataFrame:
    """`doc_id`, the struct `row` of all columns, where none can clash with an operator's, and `others`."""
    return docs.select("doc_id", F.struct("*").alias("row"), *others)


def unpack_rows(rows: DataFrame, **changes: Column) -> DataFrame:
    """The columns that `packed` put into `row`, then `changes`. These replace their namesakes in any letter case."""
    names = rows.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in changes else name: F.col("row")[name]
        for name in names
    } | changes
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def deduplicate_by_id(docs: DataFrame, preference: Column) -> DataFrame:
    """The `packed` row with the lowest `preference` of each id. A join on `doc_id` does not move the result again."""
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("preference"))
    rows = pack_rows(docs, preference.alias("preference")).repartition("doc_id")
    return rows.withColumn("place", place).filter("place = 1").select("doc_id", "row")
