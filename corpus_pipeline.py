"""From raw documents to packed training sequences.

Documents of poor quality go first, then those in no known language, then all but one of
each class of near-duplicates; what is left is packed.  Every stage reads what the one before
it wrote, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.language_id import OTHER, UNKNOWN, identify_languages, page_evidence
from caseflow.llm.near_duplicates import near_duplicate_classes
from caseflow.llm.packing import pack_documents
from caseflow.llm.quality import fit_quality, held_out, quality_of_text, statistics_of
from caseflow.llm.texts import stored, tokenizer_file
from caseflow.sources.tables import table_path


#: Mark of the column that tells rows apart from the first stage on: ids may be missing or repeated.
_KEY = "row_key"


def _key_of(docs: DataFrame) -> str | None:
    """Name of the column of keys that an earlier stage wrote; a column is known by its mark, not its name."""
    return next((field.name for field in docs.schema if _KEY in field.metadata), None)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for every row; keys hold only once the rows are written."""
    name, taken = _KEY, {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return docs.select("*", F.monotonically_increasing_id().alias(name, metadata={_KEY: True}))


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with the keys that an earlier stage wrote, or else with new ones, and their column."""
    docs = docs if _key_of(docs) else stored(_numbered(docs), "keyed-documents")
    return docs, _key_of(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier good than not, judged by their whole texts; null counts as empty."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = fit_quality(statistics_of(docs), labels.where(~held_out("doc_id")))
    return _numbered(docs.where(quality_of_text(model) >= 0.5))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is one of the known ones, likelier than all others together.

    Null and empty texts, and others without a letter, have no language and go.
    """
    docs, key = _keyed(docs)
    evidence = page_evidence(spark.read.parquet(table_path(sf_dir, "pages")))
    of_rows = docs.select(key, "doc_id").join(evidence, "doc_id").drop("doc_id").withColumnRenamed(key, "doc_id")
    found = identify_languages(docs.select(F.col(key).alias("doc_id"), "text"), docs, of_rows)
    rejected = found.where(F.col("language").isin(OTHER, UNKNOWN) | (F.col("chance") < 0.5))
    return docs.join(stored(rejected.select(F.col("doc_id").alias(key)), "rejected"), key, "left_anti").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class of near-duplicates: that with the smallest document id, one without an id only if all lack it.

    Null, empty and blank texts are one class.
    """
    docs, key = _keyed(docs)
    classes = near_duplicate_classes(docs.select(F.col(key).alias("doc_id"), "text")).withColumnRenamed("doc_id", key)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", key)).alias("first")
    kept = docs.select(key, "doc_id").join(classes, key).groupBy("class_id").agg(first).select(f"first.{key}")
    return docs.join(stored(kept, "kept"), key, "left_semi").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, a row for each piece of a document in them.

    A document longer than that is cut; a null or empty text is its end token alone.
    """
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality classifier", keep_good_quality), ("language identification", keep_known_languages),
          ("near-duplicates", keep_one_of_each_class), ("best-fit packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
