"""Language of documents, from their texts and from what their web pages say.

Evidence is combined by Bayes' rule: the likelihood of the text's byte trigrams, that of
the language declared in the page's markup, and a prior for the page's host.  The
priors are counted over the whole corpus.  A host with few pages borrows from its address
suffix, and a suffix from the corpus.  All languages that are not to be told apart are one
more candidate.  Its trigrams lie between those that are about as unlikely as one known language's
in another, and the second likeliest language's: an unusual text is still in a known language
if that one is far ahead of the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.texts import SLICES_DDL, array_sums, map_arrow, packed_arrays, spread_join, stored

LANGUAGES = ("de", "en", "es", "fr")
_BINS = 1 << 16
#: Trigrams of a text depend on one another: together they weigh no more than so many free ones.
FREE_TRIGRAMS = 200
#: Pages that a host's or suffix's own prior must outweigh, and those that contradict declared languages.
BORROWED = 20.0
#: Any language but the known ones.
OTHER = "other"
UNKNOWN = "und"
#: Where a text in another language lies between one in its own language (0) and one in a foreign one (1).
_FOREIGN = 2 / 3
#: All but letters, and words with digits, such as numbers and keys: they are alike in all languages.
_NO_WORDS = re.compile(r"(?:[\W_]++|\b[^\W\d]*+\d\w*+)++")


def trigrams(text: str | None) -> np.ndarray:
    """Bins of the UTF-8 byte trigrams of all lower-cased words of a text, or of the text if it has none.

    A text of fewer than three bytes has no trigrams; null is empty.
    """
    text = (text or "").lower()
    if len(text.encode("utf-8", "replace")) < 3:
        return np.zeros(0, np.uint32)
    words = _NO_WORDS.sub(" ", text).strip()
    raw = np.frombuffer((f" {words} " if words else text).encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    return ((raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def page_evidence(pages: DataFrame) -> DataFrame:
    """Host and declared language of every document that pages show, and how many pages each host has of it.

    The last number in an address's path is the document's id; a file ending may follow it.  Of
    several pages the one with the smallest ``page_id`` that has a host, or declares a language, counts.
    Returns ``doc_id, host, declared, hosts``, the last being an array of ``host, pages``.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    rows = pages.select(F.coalesce("page_id", F.lit((1 << 63) - 1)).alias("page"),
                        F.regexp_extract("url", r"/(\d{1,18})(?:\.\w+)?/?(?:[?#].*)?$", 1).try_cast("long").alias("doc_id"),
                        F.nullif(host, F.lit("")).alias("host"), F.nullif(declared, F.lit("")).alias("declared"))

    def first(name: str) -> Column:
        return F.min(F.when(F.col(name).isNotNull(), F.struct("page", name)))

    by_host = (rows.where(F.col("doc_id").isNotNull()).groupBy("doc_id", "host")
               .agg(F.min("page").alias("page"), first("declared").alias("said"), F.count(F.lit(1)).alias("pages")))
    shown = F.collect_list(F.when(F.col("host").isNotNull(), F.struct("host", "pages")))
    return (by_host.groupBy("doc_id").agg(first("host").alias("place"), F.min("said").alias("said"), shown.alias("hosts"))
            .select("doc_id", "place.host", "said.declared", "hosts"))


def fit_trigrams(labelled: DataFrame, languages: Sequence[str]) -> np.ndarray:
    """Logarithms of each language's trigram shares, from all rows of ``text`` with a known ``lang``.

    The last column is the level at which a text without a clearly likeliest language is in another one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {language: np.zeros(_BINS) for language in languages}
        for batch in batches:
            for text, language in zip(batch.column("text"), batch.column("lang").to_pylist()):
                np.add.at(totals[language], trigrams(text.as_py()), 1)
        yield packed_arrays(totals)

    known = labelled.where(F.col("lang").isin(*languages)).select("text", "lang")
    sums = array_sums(map_arrow(known, count, SLICES_DDL))
    counts = np.column_stack([sums.get(language, np.zeros(_BINS)) for language in languages])
    logs = np.log((counts + 0.5) / (counts + 0.5).sum(0))
    return np.column_stack([logs, np.full(_BINS, _foreign_log(counts, logs))])


def _foreign_log(counts: np.ndarray, logs: np.ndarray) -> float:
    """What a trigram of another language counts, from how labelled texts score in their own and the nearest language."""
    seen = counts.sum(0) > 0
    if not seen.any():
        return -np.log(_BINS)
    scores = (counts[:, seen] / counts[:, seen].sum(0)).T @ logs[:, seen]
    own = scores.diagonal().mean()
    if len(scores) == 1:  # no second language: as unlikely as trigrams that never occurred
        return own + _FOREIGN * (logs[:, seen].min() - own)
    np.fill_diagonal(scores, -np.inf)
    return own + _FOREIGN * (scores.max(1).mean() - own)


def _weighed(counts: Column, prior: Column) -> Column:
    """Shares of ``counts`` after ``BORROWED`` rows that are spread as ``prior``."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b) + F.lit(BORROWED)
    return F.zip_with(counts, prior, lambda own, other: (own + F.lit(BORROWED) * other) / total)


def identify_languages(documents: DataFrame, labelled: DataFrame, evidence: DataFrame,
                       languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Language of every document, ``other`` if it is none of ``languages``, and the chance that it is right.

    ``documents`` needs ``doc_id`` and ``text``, ``labelled`` needs ``text`` and ``lang``, and
    ``evidence`` is a result of ``page_evidence``; other columns are ignored.  A document
    without a page is judged by its text and the corpus.  A null text, or one of fewer than
    three bytes or without a letter, has the language ``und`` and chance 0.  Rows with a null or
    repeated ``doc_id`` are kept, each by itself.  Returns ``doc_id, language, chance``.
    """
    logs = fit_trigrams(labelled, languages)
    candidates = (*languages, OTHER)
    count = len(candidates)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                bins = trigrams(text)
                usable = len(bins) and any(map(str.isalpha, text))
                sums = logs[bins].sum(0)
                if len(languages) > 1:
                    sums[-1] = (sums[-1] + np.sort(sums[:-1])[-2]) / 2
                rows.append(sums / (1 + len(bins) / FREE_TRIGRAMS) if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["doc_id", "text_logs"])

    texts = stored(map_arrow(documents.select(F.col("doc_id").cast("long"), "text"), read,
                             "doc_id long, text_logs array<double>"), "text-evidence")

    def chances(values: Column) -> Column:
        powers = F.transform(values, lambda x: F.exp(x - F.array_max(values)))
        return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))

    rows = stored(texts.join(evidence, "doc_id", "left").withColumn("text_chances", chances(F.col("text_logs"))),
                  "page-evidence")
    sums = F.array(*[F.coalesce(F.sum(F.col("text_chances")[i]), F.lit(0.0)) for i in range(count)]).alias("counts")

    corpus = np.array(rows.agg(sums).first()["counts"]) + 1
    overall = F.array(*map(F.lit, (corpus / corpus.sum()).tolist()))
    # what pages in each language declare: one of the known languages or another one; some pages are taken to be right
    known = F.when(F.col("declared").isin(*languages), F.col("declared")).when(F.col("declared").isNotNull(), F.lit(OTHER))
    said = dict(zip(candidates, np.eye(count) * BORROWED + 0.1))
    for row in rows.where(known.isNotNull()).groupBy(known.alias("known")).agg(sums).collect():
        said[row["known"]] += np.array(row["counts"])
    totals = sum(said.values())
    declared = F.lit(None).cast("array<double>")
    for language, counts in said.items():
        declared = F.when(known == language, F.array(*map(F.lit, np.log(counts / totals).tolist()))).otherwise(declared)

    located = (rows.select("text_chances", F.inline("hosts")).withColumn("suffix", F.substring_index("host", ".", -2))
               .withColumn("text_chances", F.transform("text_chances", lambda x: x * F.col("pages"))))
    suffixes = located.groupBy("suffix").agg(sums).select("suffix", _weighed(F.col("counts"), overall).alias("suffix_prior"))
    hosts = (located.groupBy("host", "suffix").agg(sums).join(suffixes, "suffix")
             .select("host", _weighed(F.col("counts"), F.col("suffix_prior")).alias("prior")))
    nothing = F.array(*[F.lit(0.0)] * count)
    fused = F.zip_with(F.zip_with("text_logs", F.coalesce(declared, nothing), lambda a, b: a + b),
                       F.coalesce("prior", overall), lambda a, b: a + F.log(b))
    best, judged = F.array_max("fused"), F.col("text_logs").isNotNull()
    names = F.array(*map(F.lit, candidates))
    return (spread_join(rows, hosts, "host", "doc_id").withColumn("fused", chances(fused))
            .select("doc_id", F.when(judged, F.element_at(names, F.array_position("fused", best).cast("int")))
                    .otherwise(UNKNOWN).alias("language"), F.when(judged, best).otherwise(0.0).alias("chance")))
