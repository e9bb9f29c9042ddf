"""Extract lines of hand-written detail pages, the extract files built from
them, and the catalogue merged from them.  All names, numbers and pages are
made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from bizlist.plans import page_jobs
from bizlist.sources.extracts import read_extract_folder
from bizlist.sources.tables import LISTING_FIELDS

PJ = """<article><div><div><h3>Sites et réseaux sociaux</h3></div>
<ul><li><a><span class="value"> www.lea.example </span></a></li></ul></div></article>
<h1 itemprop="name">Café Léa Afficher le numéro</h1><span itemprop="streetAddress">1 rue Haute,</span>
<span itemprop="postalCode">, 75013</span><span itemprop="addressLocality">Paris</span>
<div id="coord-list-container-1"><ul>
<li><span class="num-tel-label">Fax :</span><span class="coord-numero">.01 99 00 00 02</span></li>
<li><span class="num-tel-label">tél :</span><span class="coord-numero">01 99 00 00 01</span></li></ul></div>
<ul class="liste-horaires-principaux"><li><ul><li itemprop="openingHours" content="Mo 08:00-12:00"></li>
<li itemprop="openingHours">fermé</li></ul></li></ul>
<span class="activite-premiere-visibilite activite">cafés, bars ,</span>
<div itemprop="description">Un  "vrai" café;</div>"""

MW = """<div class="shareButtons"></div><h2><span itemprop="name">Café LÉA</span></h2>
<div><span itemprop="streetAddress">1 rue Haute</span><span itemprop="postalCode">75013</span>
<span itemprop="telephone">01 99 00 00 01</span><span itemprop="telephone">01 99 00 00 01;</span></div>
<div><a itemprop="addressLocality">Paris</a> <a itemprop="addressLocality">13</a></div>
<div><b>Créé:</b></div><div> 1999 </div>
<div><span><i class="icon-envelope-alt"></i></span><a>afficher l'email</a></div>
<dl><div class="col-sm-9"><a>Bistrot - vins</a></div></dl>"""

N118 = """<h1 itemprop="name">Garage Nord</h1><span itemprop="postalCode">F-59000</span>
<p itemprop="telephone"> 03 99 00 00 03; </p><p itemprop="telephone"></p>
<p class="websiteAndShare"><a>a.example</a><a>b.example</a></p><li class="label-child">garages</li><footer></footer>"""


def result(*urls: str) -> str:
    return '<footer></footer><div class="listwrapper"><div class="box-company"><div>%s</div></div></div>' % "".join(f'<a href="{u}"></a>' for u in urls)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("pages"))
    rows = [
        (1, "pj", "cafés", "", None, "http://pj.example/1", PJ),
        (2, "mw", "bons cafés", "075-0113", None, "http://mw.example/2", MW),
        (3, "n118", "garage", "", None, "http://n118.example/3", N118),
        (4, "mw", "bons cafés", "075-0113", None, "http://mw.example/4", "<p>stopped"),
        (5, "mw", "bons cafés", "075-0113", 1, "http://mw.example/s", result("/4", "/2")),
        (6, "mw", "cafés", "", 1, "http://mw.example/t", result("/2")),
    ]
    schema = "page_id long, profile string, search string, partition_id string, page_no int, url string, html string"
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/stored_pages.parquet")
    captures = [(2, "leaQﬁcafe.example"), (2, "aQﬁb.example"), (2, None), (1, "xQﬁy.example")]
    spark.createDataFrame(captures, "page_id long, ocr_text string").write.parquet(f"{base}/email_captures.parquet")
    spark.createDataFrame([(1, "bistrot", "cafés")], "line_no int, category_from string, category_to string").write.parquet(
        f"{base}/category_dictionary.parquet"
    )
    return base


def filled(row) -> dict:
    return {c: row[c] for c in LISTING_FIELDS if row[c]}


def test_listing_lines(spark, stored):
    got = {r.page_id: filled(r) for r in page_jobs.listing_extract_lines(spark, stored).collect()}
    assert got == {
        1: {"name": "Café Léa", "address": "1 rue Haute", "cp": "75013", "city": "Paris", "tel1": "01 99 00 00 02",
            "tel2": "01 99 00 00 01", "web1": "www.lea.example", "hours": "Mo 08:00-12:00", "business": "cafés, bars",
            "additional": 'Un "vrai" café'},
        2: {"id": "0", "name": "Café LÉA", "address": "1 rue Haute", "cp": "75013", "city": "Paris 13", "creation": "1999",
            "tel1": "01 99 00 00 01", "mail": "lea@cafe.example", "business": "Bistrot"},
        3: {"name": "Garage Nord", "cp": "59000", "tel1": "03 99 00 00 03", "web1": "a.example¤b.example", "business": "garages"},
    }


def test_attribute_lines(spark, stored):
    rows = page_jobs.attribute_extract_lines(spark, stored).collect()
    assert {r.flag for r in rows} == {""}
    got = sorted((r.page_id, r.id, r.type, r.raw, r.clean) for r in rows)
    assert got == sorted([
        (1, "", "Fax", "01 99 00 00 02", "01 99 00 00 02"),
        (1, "", "FixedPhone", "01 99 00 00 01", "01 99 00 00 01"),
        (1, "", "WebSite", "www.lea.example", "www.lea.example"),
        (1, "", "OpeningHours", "Mo 08:00-12:00", "Mo 08:00-12:00"),
        (1, "", "BusinessCategory", "cafés, bars", "cafés, bars"),
        (2, "0", "FixedPhone", "01 99 00 00 01", "01 99 00 00 01"),
        (2, "0", "Email", "leaQﬁcafe.example", "lea@cafe.example"),
        (2, "0", "BusinessCategory", "Bistrot - vins", "Bistrot"),
        (3, "", "UnspecifiedPhone", "03 99 00 00 03;", "03 99 00 00 03;"),
        (3, "", "UnspecifiedPhone", "", ""),
        (3, "", "WebSite", "a.example¤b.example", "a.example¤b.example"),
        (3, "", "BusinessCategory", "garages", "garages"),
    ])


def test_catalogue(spark, stored):
    rows = {r.key: r for r in page_jobs.catalogue_from_pages(spark, stored).collect()}
    assert set(rows) == {"0199000002", "0199000001", "0399000003"}
    lea = rows["0199000001"]
    assert (lea.name, lea.telephone, lea.categories, lea.directories, lea.pages) == ("Café LÉA", "01 99 00 00 01", "cafés", "mw", 1)
