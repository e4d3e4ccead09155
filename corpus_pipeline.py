"""From raw documents to packed token sequences for training a language model.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before it kept. Its result is
written as Parquet and read again as the next stage's documents. All stages but the last return the columns of
the documents table, whatever their names, and one more: the document's id with a number that no other row has. Stages
decide and join by it, since ids can be missing or stand in several rows; it sorts as the ids do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.contamination import find_contained
from cadenza.llm.language import predict_language, train_language_model
from cadenza.llm.line_dedup import remove_repeats
from cadenza.llm.packing import pack_documents
from cadenza.llm.simhash import near_duplicates
from cadenza.session import new_run_dir
from cadenza.sources import read_table


ROW = {"row_identity": True}


def _row_column(docs: DataFrame) -> str | None:
    """The column that tells rows apart. It is known by its metadata, so that a table's own columns may have any name."""
    return next((f.name for f in docs.schema if f.metadata == ROW), None)


def _with_row(docs: DataFrame) -> DataFrame:
    name = "row"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.struct("doc_id", F.monotonically_increasing_id().alias("number")).alias(name, metadata=ROW))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a column that tells rows apart. New numbers are written first, as they could differ when computed again."""
    if _row_column(docs):
        return docs
    path = new_run_dir(docs.sparkSession, "numbered_documents")
    _with_row(docs).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _renamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named so that no operator's result can meet them, and the new names."""
    names = {c: f"column{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*[F.col(f"column{i}").alias(f.name, metadata=f.metadata) for i, f in enumerate(docs.schema)])


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose row is not listed. The list is written first: its size then decides how it is joined."""
    path, row = new_run_dir(docs.sparkSession, "dropped_documents"), _row_column(docs)
    rows.select(row).distinct().write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), row, "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts without letters and texts whose language the model is not sure of; numbers the rows."""
    plain, names = _renamed(docs)
    model = train_language_model(plain, text_col=names["text"], label_col=names["lang"])
    found = _restored(predict_language(plain, model, text_col=names["text"]).where("accepted"), docs)
    return found if _row_column(docs) else _with_row(found)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; drops documents of which nothing is left."""
    docs = _numbered(docs)
    plain, names = _renamed(docs)
    cut = remove_repeats(plain, id_col=names[_row_column(docs)], text_col=names["text"])
    changed, text = F.col("removed_words") > 0, F.col(names["text"])
    cut = cut.where(~changed | (F.length(F.trim(text)) > 0))
    if "n_chars" in names:
        size = names["n_chars"]
        cut = cut.withColumn(size, F.when(changed, F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col(size)))
    return _restored(cut, docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    docs = _numbered(docs)
    row = _row_column(docs)
    return _without(docs, near_duplicates(docs.select(row, "text"), shingle_words=3, radius=3, id_col=row).where(F.col(row) != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark table."""
    docs = _numbered(docs)
    return _without(docs, find_contained(docs, read_table(spark, data_dir, "benchmark"), id_col=_row_column(docs)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 1,024 tokens, a row for each piece of a document."""
    return pack_documents(docs, block_bytes=3 << 20)


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", cut_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages in turn to the documents table and returns the packed pieces."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
