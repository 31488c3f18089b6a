"""Runs of the corpus operators over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.llm.byte_pairs import encode_and_decode
from caseflow.llm.exact_search import largest_inner_products
from caseflow.llm.language_id import identify_languages, page_evidence
from caseflow.llm.near_duplicates import near_duplicate_classes
from caseflow.llm.packing import pack_documents
from caseflow.llm.partitioned_search import nearest_neighbours
from caseflow.llm.quality import score_documents
from caseflow.llm.secret_formats import find_secrets, span_report
from caseflow.llm.sharding import shard_records
from caseflow.llm.texts import tokenizer_file
from caseflow.llm.token_files import token_file_round_trip
from caseflow.llm.warc import archive_round_trip
from caseflow.llm.whitening import whiten
from caseflow.sources.tables import table_path

SHARDS = 24
#: Every twentieth vector is searched for.
ASKED = "id % 20 = 0"

#: What ``exact_neighbours`` returns, by comparing every query with every row.
EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS v FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) > 0
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2]))::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id % 20 = 0 AND c.vec_id <> q.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

#: What ``archived_pages`` reads back from the archives.
ARCHIVED_PAGES_SQL = """
WITH hashed AS (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
                FROM pages),
first AS (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM hashed)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN first_id END AS refers_to
FROM first
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token-id files in ``doc_id`` order and list the documents in them."""
    return token_file_round_trip(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth vector."""
    return largest_inner_products(_table(spark, data_dir, "embeddings"), ASKED)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document among 24, and among 25."""
    return shard_records(_table(spark, data_dir, "documents"), [1.0] * SHARDS, [1.0] * (SHARDS + 1))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates that every document belongs to."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows found for every twentieth vector."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), ASKED)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from its text and the page that shows it."""
    documents = _table(spark, data_dir, "documents")
    return identify_languages(documents, documents, page_evidence(_table(spark, data_dir, "pages")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list what the archives hold."""
    return archive_round_trip(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's byte-pair ids and of what they decode to."""
    return encode_and_decode(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the four leading axes of all, scaled to variance one."""
    return whiten(_table(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and the places of all."""
    return span_report(find_secrets(_table(spark, data_dir, "documents")))
