import random
import re

import pytest

from tabloom.llm.language import fit_text_model, identify_languages
from tabloom.llm.queries import read_corpus_table
from tabloom.operators import execution
from tests.llm.corpus import documents
from tests.support import records, sample_dir

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
# The language codes are real, but the vocabularies and URLs are synthetic.
SYLLABLES = {
    "de": ["sch", "ung", "ei", "ü", "keit"],
    "en": ["th", "ing", "ow", "ly", "ea"],
    "fr": ["eau", "é", "qu", "oi"],
}


def generate_sentence(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    rows = [
        (i, generate_sentence(rng, language, 50), language, None)
        for i in range(20)
        for language in SYLLABLES
    ]
    return fit_text_model(
        documents(
            spark, [*rows, (None, None, "en", None), (99, "no language", None, None)]
        )
    )


@pytest.mark.parametrize("small_table_rows", [execution.SMALL_TABLE_ROWS, 0])
def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, monkeypatch, model, small_table_rows
):
    monkeypatch.setattr(execution, "SMALL_TABLE_ROWS", small_table_rows)
    rng = random.Random(16)
    crawl = [("en", f"site{i}.com") for i in range(60)] + [
        ("de", f"seite{i}.de") for i in range(25)
    ]
    crawl += [("fr", "www.maison.com")] * 30 + [("de", "de.maison.com")] * 12
    pages = [
        (
            1000 + i,
            f"https://{host}/{i}",
            f'<html lang="{language}"><p>{generate_sentence(rng, language, 30)}</p>',
        )
        for i, (language, host) in enumerate(crawl)
    ]
    script = f"<script>{generate_sentence(rng, 'en', 300)}</script><!-- {generate_sentence(rng, 'en', 300)} -->"
    cases = [
        (
            "https://seite1.de/",
            f'<html lang="en">{script}{generate_sentence(rng, "fr", 30)}',
            "fr",
            "fr",
        ),
        ("https://new.org/", "<HTML class=x LANG='fr-CA'><p>2024</p>", None, "fr"),
        ("http://user@DE.maison.com:8080/x", "", None, "de"),
        ("https://shop.maison.com", None, None, "fr"),
        ("https://neu.de?q", '<html lang="xx">&amp;', None, "de"),
        ("no address", "<script>" + generate_sentence(rng, "de", 50), None, "en"),
        (None, None, None, "en"),
        (None, "<p>" * 50_000 + generate_sentence(rng, "de", 60_000), "de", "de"),
    ]
    pages += [(i, url, html) for i, (url, html, *_) in enumerate(cases)] + [
        (None, None, None)
    ] * 2
    predictions = identify_languages(
        documents(spark, pages, PAGE_SCHEMA), model
    ).collect()
    assert len(predictions) == len(pages) and all(
        1 / 3 <= row.confidence <= 1 for row in predictions
    )
    languages_by_id = {
        row.page_id: (row.text_language, row.language) for row in predictions
    }
    assert [languages_by_id[i] for i in range(len(cases))] == [
        case[2:] for case in cases
    ]


def test_boilerplate_lang_attribute_is_not_trusted(spark, model):
    rng = random.Random(17)
    crawl = [("en", "a.com")] * 50 + [("de", "b.com")] * 20
    pages = [
        (i, f"//{host}", f"<html lang=en>{generate_sentence(rng, language, 30)}")
        for i, (language, host) in enumerate(crawl)
    ]
    predictions_df = identify_languages(
        documents(spark, [*pages, (-1, "//b.com", "<html lang=en>")], PAGE_SCHEMA),
        model,
    )
    assert predictions_df.where("page_id = -1").first().language == "de"


def test_identifies_sample_page_languages_without_lang_attributes(spark):
    data_dir = sample_dir("sf0.01")
    expected = {
        row["page_id"]: re.search('lang="(..)"', row["html"])[1]
        for row in records(data_dir, "pages")
    }
    pages = read_corpus_table(spark, data_dir, "pages").selectExpr(
        "page_id", "url", "replace(html, 'lang=') AS html"
    )
    predictions_df = identify_languages(
        pages,
        fit_text_model(read_corpus_table(spark, sample_dir("sf0.001"), "documents")),
    )
    assert sum(
        row.language == expected[row.page_id] for row in predictions_df.collect()
    ) >= 0.98 * len(expected)
