"""Tests for publishing subjects and links, refreshing links, and generating URL names."""

import json
import logging
import re

import pytest

from bindery import queries
from bindery.plans.catalog.books import explode_links, with_links
from bindery.plans.catalog.links_feed import build_links_feed
from bindery.plans.catalog.url_names import build_url_names
from bindery.schemas import FEED_SCHEMAS
from tests import brute_force
from tests.comparing import assert_rows_equal

KEY_COLUMNS = ("primary_isbn13", "asin", "asin_active", "retailer", "product_uri")


def make_link(name, url):
    return {"name": name, "url": url}


def book(isbn, links=None, **fields):
    links_json = None if links is None else json.dumps(links)
    return {
        "primary_isbn": isbn,
        "asin": f"a{isbn}",
        "retailer_site_links": links_json,
        **fields,
    }


def newsletter(isbn, *links):
    return {"primary_isbn": isbn, "retailer_links": {"1": list(links)}}


BOOKS = [
    book("1", {"6": [make_link("A", "u6")], "1": [make_link("B", "u1")]}),
    book("2"),
    book("3", [make_link("A", "u3")], partner_title="false"),
    book("4", {"1": [make_link("A", "u4")]}, partner_title="x"),
    book("5", [{"url": "u5"}]),
    book("6", {"6": [], "1": [make_link("A", "u6")]}),
]
EXPECTED_FEED_ROWS = [
    ("1", "p1", 1, "A", "u6"),
    ("1", "k1", 0, "A", "u6"),
    ("2", "a2", 1, "R", "n2"),
    ("3", "a3", 1, "R", "n3"),
    ("4", "a4", 1, "", ""),
    ("5", "a5", 1, "", ""),
]


@pytest.fixture
def catalog(feeds):
    return feeds(
        books=BOOKS,
        newsletter_books=[
            *(newsletter(isbn, make_link("R", f"n{isbn}")) for isbn in "2356"),
            newsletter("3", make_link("M", "")),
        ],
        pricing=[{"isbn13": f"e{isbn}", "primary_isbn13": isbn} for isbn in "13"],
        kep_titles=[{"isbn13": f"e{isbn}", "asin_kep": f"k{isbn}"} for isbn in "139"],
        retail_catalog=[
            {"asin": f"p{n}", "reference_id": "e1", "activate": n} for n in (0, 1)
        ],
    )


def test_link_parsing_rejects_trailing_content_and_allows_duplicate_keys(feed):
    # The first three JSON strings are intentionally malformed.
    expected = {
        '[{"name":"A","url":"u"}]}]': ("", ""),
        '[{"name":"A","url":"u"}],{"seal":0}]': ("", ""),
        '{"1":[{"name":"A","url":"u"}]},"6":[]': ("", ""),
        '{"1":[{"name":"A","url":"u"}],"3":[],"3":[]}': ("A", "u"),
        '{"6":"[]","1":[{"name":"B","name":"A","url":"u"}]}': ("A", "u"),
        ' [{"name":"A","x":1,"x":2}]': ("A", None),
        '{"3":[],"3":[]}': (None, None),
    }
    books_df = feed("books", *({"retailer_site_links": text} for text in expected))
    actual_df = explode_links(with_links(books_df), "retailer_site_links").drop(
        "position"
    )
    assert_rows_equal(actual_df, [(text, *link) for text, link in expected.items()])


def test_deduplicates_documents_only_when_all_published_values_match(feeds):
    duplicates = [
        book("1", description="<i></i>", volume="3.0"),
        book("1", volume="3", format="x"),
    ]
    award_winners = [book("2", award_winner="true"), book("2", award_winner="Y")]
    catalog = feeds(books=[*duplicates, *award_winners, book("3", title=""), book("3")])
    feed_df = build_links_feed(catalog("books"), catalog)
    assert_rows_equal(
        feed_df.groupBy("primary_isbn13").count(), [("1", 1), ("2", 2), ("3", 2)]
    )


def test_slugs_transliterate_titles_in_any_script(feed):
    expected_slugs = {
        "Café Straße — Map 📚": "cafe-strasse-map",
        "Жизнь и судьба": "zhizn-i-sudba",
        "Мастер и Маргарита": "master-i-margarita",
        "Щука, Чехов, Юля": "shchuka-chekhov-yulya",
        "キャット": "kyatto",
        "こころ": "kokoro",
        "ガンダム": "gandamu",
        "ラーメン２": "ramen2",
        "Οδύσσεια": "odysseia",
        "한글": "hangeul",
        "三体": "santi",
        "📚": "book",
        "": "book",
        None: "book",
    }
    url_names_df = build_url_names(
        feed("books", *({"title": title} for title in expected_slugs))
    )
    assert dict(url_names_df.select("title", "slug").collect()) == expected_slugs


def test_flags_ambiguous_transliterations_for_review(feed):
    expected_flags = {
        "東京物語": True,
        "吾輩は猫である": True,
        "こころ": False,
        "Мир": False,
        None: False,
    }
    url_names_df = build_url_names(
        feed("books", *({"title": title} for title in expected_flags))
    )
    assert (
        dict(url_names_df.select("title", "needs_review").collect()) == expected_flags
    )


def test_url_names_disambiguate_distinct_books_but_not_duplicates(feed):
    books = [
        ("1", "Мир"),
        ("2", "Mir!"),
        (None, "mir"),
        *[("3", "Solo")] * 2,
        ("4", "Mir 1"),
    ]
    url_names_df = build_url_names(
        feed(
            "books", *({"primary_isbn": isbn, "title": title} for isbn, title in books)
        )
    )
    actual = [row.url_name for row in url_names_df.orderBy("doc_id").collect()]
    assert actual == ["mir--1", "mir--2", "mir--d3", "solo", "solo", "mir-1"]


def test_every_document_gets_valid_url_name_unique_to_its_isbn(spark, data_dir):
    isbn_by_doc_id = {
        doc["doc_id"]: doc["primary_isbn"]
        for doc in brute_force.read_feed_rows(data_dir, "books")
    }
    rows = queries.book_slugs_any_script(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(isbn_by_doc_id)
    assert all(re.fullmatch("[a-z0-9]+(--?[a-z0-9]+)*", row.url_name) for row in rows)
    assert len({(row.url_name, isbn_by_doc_id[row.doc_id]) for row in rows}) == len(
        {row.url_name for row in rows}
    )
