"""Near-duplicates, languages, quality and archives on small made-up corpora."""

import collections
import hashlib
import random

import numpy as np
import pytest

from caseflow.llm.language_id import identify_languages, page_evidence
from caseflow.llm.near_duplicates import near_duplicate_classes, shingles, signatures
from caseflow.llm.quality import isotonic, score_documents
from caseflow.llm.warc import archive_round_trip

DOCUMENTS = "doc_id long, text string, copy string"


def words(seed, n=80):
    return [f"w{random.Random(seed * 1000 + i).randint(0, 10**6)}" for i in range(n)]


def changed(text, *places):
    return [f"new{i}" if i in places else w for i, w in enumerate(text)]


def linked_corpus():
    """Groups of edited copies and odd rows, with the classes that all pairs give."""
    chosen, texts = random.Random(2), {}
    for group in range(12):
        base = words(group)
        for _ in range(chosen.randint(1, 12)):
            texts[len(texts)] = " ".join(changed(base, *chosen.sample(range(80), chosen.randint(0, 3))))
    sets = {i: collections.Counter(zip(*[t.split()[j:] for j in range(5)])) for i, t in texts.items()}
    links = [(a, b) for a in texts for b in range(a) if (sets[a] & sets[b]).total() >= 0.8 * (sets[a] | sets[b]).total()]
    classes = {i: i for i in texts}
    for _ in texts:
        for a, b in links:
            classes[a] = classes[b] = min(classes[a], classes[b])
    odd = [(900, None), (901, " "), (902, "one two"), (903, "one two"), (904, "one")]
    return [*texts.items(), *odd], classes | {900: 900, 901: 900, 902: 902, 903: 902, 904: 904}


def test_near_duplicates_equal_brute_force(spark):
    rows, classes = linked_corpus()
    documents = spark.createDataFrame([(i, t, "") for i, t in rows], DOCUMENTS)
    assert dict(near_duplicate_classes(documents).collect()) == classes
    assert near_duplicate_classes(documents.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    hashes = np.random.default_rng(1).integers(1 << 63, size=1000, dtype=np.uint64)
    weights = np.random.default_rng(2).integers(1, 9, 1000)
    one, other = signatures([(hashes[:800], weights[:800]), (hashes[200:], weights[200:])])
    assert abs((one == other).mean() - weights[200:800].sum() / weights.sum()) < 0.12
    assert shingles("a b c d e f a b c d e")[1].tolist().count(2) == 1


LANGUAGES = {"en": "the cat and the dog were in the house with that thing", "de": "der hund und die katze sind nicht im haus",
             "fr": "le chat et le chien sont dans la maison avec nous", "es": "el gato y el perro no estan en la casa"}


def test_languages_use_pages_where_texts_are_short(spark):
    known = [(i, " ".join(random.Random(i).choices(text.split(), k=12)), lang)
             for i, (lang, text) in enumerate(list(LANGUAGES.items()) * 30)]
    labelled = spark.createDataFrame(known, "doc_id long, text string, lang string")
    pages = spark.createDataFrame(
        [(i, f"https://site-{lang}.example/{lang}/{i}?q=1", f'<html lang="{lang}"><p>') for i, _, lang in known]
        + [(500, "https://site-fr.example/fr/500", "<html LANG='fr'>"), (501, None, None)], "page_id long, url string, html string")
    tested = [(i, t) for i, t, _ in known] + [(500, "xqzw"), (502, None), (503, "12 34"), (None, LANGUAGES["de"])]
    found = identify_languages(spark.createDataFrame(tested, "doc_id long, text string"), labelled, page_evidence(pages))
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(tested) and all(rows[i].language == lang for i, _, lang in known)
    assert rows[500].language == "fr" and rows[None].language == "de"
    assert [rows[i][1:] for i in (502, 503)] == [("und", 0.0)] * 2
    assert identify_languages(labelled.limit(0), labelled, page_evidence(pages)).count() == 0


#: Texts in languages that the corpus does not hold.
FOREIGN = {"ru": "Все люди рождаются свободными и равными в своем достоинстве и правах.",
           "zh": "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心。",
           "pl": "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
           "it": "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti."}


def test_other_languages_are_told_from_known_ones(spark):
    known = [(i, " ".join(random.Random(i).choices(text.split(), k=12)), lang)
             for i, (lang, text) in enumerate(list(LANGUAGES.items()) * 30)]
    labelled = spark.createDataFrame(known, "doc_id long, text string, lang string")
    # the numbers and the key are made up for the test
    noisy = [(300 + i, f"{text} 4716 5501 9928 key=9f8e7d6c5b4a39281706 +++", lang) for i, (lang, text) in enumerate(LANGUAGES.items())]
    foreign = [(400 + i, text, "other") for i, text in enumerate(FOREIGN.values())]
    pages = spark.createDataFrame([(1, "https://a.example/500", "<html lang='it'>"), (2, "https://b.example/501", "<html lang='fr'>")],
                                  "page_id long, url string, html string")
    tested = [*known, *noisy, *foreign, (500, "xqzw", "other"), (501, "la la", "fr")]
    documents = spark.createDataFrame(tested, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(documents, labelled, page_evidence(pages)).collect()}
    assert {i: found[i].language for i, _, _ in tested} == {i: lang for i, _, lang in tested}
    assert all(found[i].chance > 0.9 for i, _, _ in known + noisy + foreign)


#: Ordinary paragraphs, written for the test.
PROSE = {
    "en": "The committee met on Tuesday to discuss the new budget, and most of its members agreed that the roads in the northern part of "
          "the county should be repaired before winter. A final vote is expected next month.",
    "de": "Sie öffnete das Fenster und blickte auf die ruhige Straße, wo zwei Kinder mit einem Ball spielten, während ihre Mutter mit "
          "einem Nachbarn über das Wetter sprach.",
    "fr": "Elle ouvrit la fenêtre et regarda la rue tranquille, où deux enfants jouaient au ballon pendant que leur mère parlait du temps "
          "avec un voisin.",
    "es": "El comité se reunió el martes para discutir el nuevo presupuesto, y la mayoría de sus miembros estuvo de acuerdo en que las "
          "carreteras del norte deberían repararse antes del invierno.",
    "it": "Il comitato si è riunito martedì per discutere il nuovo bilancio e la maggior parte dei membri ha convenuto che le strade del "
          "nord dovrebbero essere riparate prima dell'inverno.",
    "sv": "Utskottet träffades på tisdagen för att diskutera den nya budgeten, och de flesta ledamöterna var överens om att vägarna i norr "
          "borde repareras före vintern."} | {lang: text * 3 for lang, text in FOREIGN.items() if lang != "it"}


def test_unseen_and_ordinary_texts_keep_their_language(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("lang in ('de', 'en', 'es', 'fr') and n_chars > 50")
    learnt = documents.where("crc32(string(doc_id)) % 3 <> 1").select("text", "lang")
    prose = spark.createDataFrame([(-1 - i, lang, text) for i, (lang, text) in enumerate(PROSE.items())], "doc_id long, lang string, text string")
    tested = documents.where("crc32(string(doc_id)) % 3 = 1").select("doc_id", "lang", "text").unionByName(prose)
    no_pages = page_evidence(spark.createDataFrame([], "page_id long, url string, html string"))
    found = identify_languages(tested, learnt, no_pages).join(tested.select("doc_id", "lang"), "doc_id").collect()
    assert {r.lang: r.language for r in found if r.doc_id < 0} == {lang: lang if lang in LANGUAGES else "other" for lang in PROSE}
    held_out = [r.language == r.lang for r in found if r.doc_id >= 0]
    assert sum(held_out) > 0.99 * len(held_out)


def test_page_addresses_may_have_file_endings(spark):
    ends = ["/en/4033.html", "/en/4034.html?page=2", "/en/4035/", "/en/4036#top", "/en/v4037.html", "/en/4038.5/about"]
    pages = spark.createDataFrame([(i, f"https://a.b.example{end}", "<html lang='en'>") for i, end in enumerate(ends)],
                                  "page_id long, url string, html string")
    found = sorted(map(tuple, page_evidence(pages).select("doc_id", "host", "declared").collect()))
    assert found == [(i, "a.b.example", "en") for i in (4033, 4034, 4035, 4036)]


def test_all_pages_of_a_document_count(spark):
    pages = [(1, "https://a.example/7", None), (2, "https://b.example/7", "<html lang='fr'>"), (3, "https://b.example/7.html", "<html lang='de'>")]
    evidence = page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [(r.doc_id, r.host, r.declared, sorted(map(tuple, r.hosts))) for r in evidence] == [(7, "a.example", "fr", [("a.example", 1), ("b.example", 2)])]


def test_hosts_are_known_by_later_pages_too(spark):
    known = [(i, " ".join(random.Random(i).choices(text.split(), k=12)), lang)
             for i, (lang, text) in enumerate(list(LANGUAGES.items()) * 30)]
    labelled = spark.createDataFrame(known, "doc_id long, text string, lang string")
    pages = [(i, f"https://all.example/{i}", None) for i, _, _ in known]
    pages += [(1000 + i, f"https://{lang}.test/{i}", None) for i, _, lang in known] + [(2000, "https://fr.test/500", None), (2001, "https://es.test/501", None)]
    documents = spark.createDataFrame([*known, (500, "la la", None), (501, "la la", None)], labelled.schema)
    evidence = page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.doc_id: r.language for r in identify_languages(documents, labelled, evidence).collect()}
    assert (found[500], found[501]) == ("fr", "es")


def test_quality_is_learnt_and_held_out_rows_follow(spark):
    def text(i):
        good = " ".join(words(i, 30))
        return good.upper().replace(" ", "!! ") if i % 3 == 0 else good

    documents = spark.createDataFrame([(i, text(i), "") for i in range(600)] + [(900, None, ""), (None, "a", "")], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 3 != 0), None) for i in range(600)] + [(900, None, None)],
                                   "doc_id long, quality int, text string")
    rows = score_documents(documents, labels).collect()
    tested = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(rows) == 602 and len(tested) > 150
    assert np.mean([r.predicted == (r.doc_id % 3 != 0) for r in tested]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in score_documents(documents, labels.limit(0)).collect()} == {0.5}
    assert score_documents(documents.limit(0), labels).count() == 0


def test_isotonic_curve_pools_what_falls():
    levels, chances = isotonic(np.array([0.0, 1, 2, 3]), np.array([0.0, 3, 1, 4]), np.array([4.0, 4, 4, 4]))
    assert levels.tolist() == [0, 1.5, 3] and (np.diff(chances) > 0).all()


@pytest.mark.parametrize("records", [0, 1, 40])
def test_archives_return_every_page(spark, records):
    bodies = [None, "", "short", "short", "ü" * 60, "ü" * 60, "ü" * 60] + [f"<p>{' '.join(words(i))}</p>" for i in range(records)]
    pages = [(i, "http://a.example/\r\nX: y" if i % 2 else None, body) for i, body in enumerate(bodies)] if records else []
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r[1:] for r in archive_round_trip(table).collect()}
    assert got == {i: (len(raw := (body or "").encode()), hashlib.sha256(raw).hexdigest(),
                       *(("revisit", 4) if i in (5, 6) else ("response", None))) for i, _, body in pages}


def test_shingles_are_kept_only_of_documents_that_may_have_near_copies(spark, monkeypatch):
    from caseflow.llm import near_duplicates as nd

    kept, store = [], nd.stored

    def watched(df, name):
        rows = store(df, name)
        kept.extend([rows.count()] if "members" in rows.columns else [])
        return rows

    monkeypatch.setattr(nd, "stored", watched)
    # texts made up for the test: the last two differ in one word
    texts = [" ".join(f"w{i}x{n}" for n in range(80)) for i in range(20)]
    documents = spark.createDataFrame(list(enumerate([*texts, texts[-1] + " more"])), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in nd.near_duplicate_classes(documents).collect()}
    assert found == {**{i: i for i in range(20)}, 20: 19}
    assert kept == [2]
