"""Page extraction on made-up pages written for the tests (not real sites)."""

from __future__ import annotations

import datetime as dt

import pytest

from bizlist.operators import pages as ops

PJ_RESULT = """<html><body><span class="denombrement"><strong id="SEL-nbresultat"> 1 234 </strong></span>
<article><h2 class="company-name"><a href="#">x</a><a href="/fiche/1">F</a></h2></article>
<article><h2 class="company-name"><a href="#">y</a><a>no href</a></h2></article>
<article><h2 class="company-name"><a href="#">z</a><a href="https://other.example/fiche/2">F</a></h2></article>
<a id="pagination-next" href="?page=2">next</a></body></html>"""

N118_BLOCKED = """<html><body><article><section class="staticContent ieWrapperFix">
  Nos systèmes ont détecté un trafic important en provenance de votre réseau</section></article>
<footer>f</footer></body></html>"""

N118_EMPTY = "<html><body><h2><a href='/x'>x</a></h2><footer>f</footer></body></html>"
MW_INCOMPLETE = "<html><body><div class='listwrapper'><div class='box-company'><div><a href='/c/1'>v</a>"

N118_RESULT = """<html><body><p class="resultCount">3 résultats</p>
<h2><a href="/fiche/9">a</a></h2><h2><a href="/fiche/9">again</a></h2>
<nav><a data-page="1" href="?p=1">1</a><a data-page="3" href="?p=3">3</a><a data-page="2" href="?p=2">2</a></nav>
<footer>f</footer></body></html>"""

PJ_DETAIL = """<html><head><script>var t = "<p>" + "</p>"; if (a < b && c) {}</script></head><body>
<h1 itemprop="name">  Perjoès &amp; Fils  Afficher le numéro </h1>
<span itemprop="streetAddress">, 146 rue Haute</span> <span itemprop="postalCode">,  49820</span>
<span itemprop="addressLocality">Goudorens</span>
<div id="coord-list-container-1"><ul>
 <li><span class="num-tel-label">tél :</span><span class="coord-numero">. 05 99 41 12 08</span></li>
 <li><span class="num-tel-label">Fax :</span><span class="coord-numero">05 99 41 12 09;</span></li>
 <li><span class="num-tel-label">Standard</span><span class="coord-numero">05 99</span></li>
</ul></div>
<span class="activite-premiere-visibilite activite"> . Couvreur ,</span>
<p>unclosed paragraph <b>bold
</body></html>"""

MW_DETAIL = """<html><body><h2><span itemprop="name">Norlanperot Rogar</span></h2>
<div><span itemprop="streetAddress">42 chemin</span> <span itemprop="postalCode">51980</span>
<div class="ville"><a itemprop="addressLocality" href="/v">Garnaière</a> (51)</div></div>
<div class="row"><div><b>Créé:</b></div><div> 1957 </div></div>
<div class="row"><div><b>TVA / SIRET:</b></div><div>00012</div></div>
<dl><div class="col-sm-9"><a>Taxi - transport de malades</a></div><div class="col-sm-9"><a>Auto-école - permis</a></div></dl>
<div class="shareButtons">s</div></body></html>"""

N118_DETAIL_EMPTY_NAME = "<html><body><h1 itemprop='name'>  </h1><footer>f</footer></body></html>"


@pytest.fixture(scope="module")
def stored(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [
        (1, "https://pj.example/annuaire/search?q=a", PJ_RESULT, "pj", "garage", "075", 1, t),
        (2, "https://n118.example/r", N118_BLOCKED, "n118", "bistrot", "", 1, t),
        (3, "https://n118.example/r2", N118_EMPTY, "n118", "bistrot", "", 2, t),
        (4, "https://mw.example/s", MW_INCOMPLETE, "mw", "avocat", "", 1, t),
        (5, "https://n118.example/r3", N118_RESULT, "n118", "cafés", "", 1, t),
        (10, "https://pj.example/fiche/1", PJ_DETAIL, "pj", "garage", "075", None, t),
        (11, "https://mw.example/company/1", MW_DETAIL, "mw", "avocat", "", None, t),
        (12, "https://n118.example/fiche/9", N118_DETAIL_EMPTY_NAME, "n118", "cafés", "", None, t),
    ]
    return spark.createDataFrame(
        rows,
        "page_id long, url string, html string, profile string, search string, partition_id string, "
        "page_no int, fetched_at timestamp",
    )


def test_classification(spark, stored):
    status = {r.page_id: (r.status, r.result_count_text) for r in ops.classify_result_pages(ops.result_page_fields(stored)).collect()}
    assert status == {
        1: ("ok", "1 234"), 2: ("blocked", ""), 3: ("empty", ""), 4: ("incomplete", None), 5: ("ok", "3 résultats"),
    }


def test_links_and_next(spark, stored):
    fields = ops.result_page_fields(stored)
    links = sorted(tuple(r) for r in ops.detail_links(fields).collect())
    assert links == [
        (1, 0, "https://pj.example/fiche/1"),
        (1, 2, "https://other.example/fiche/2"),
        (3, 0, "https://n118.example/x"),
        (4, 0, "https://mw.example/c/1"),
        (5, 0, "https://n118.example/fiche/9"),
        (5, 1, "https://n118.example/fiche/9"),
    ]
    nxt = dict((r.page_id, r.next_url) for r in ops.next_pages(fields).collect())
    assert nxt[1] == "https://pj.example/annuaire/search?page=2"
    assert nxt[5] == "https://n118.example/r3?p=2"
    assert nxt[2] is None


def test_detail_pages(spark, stored):
    fields = ops.detail_page_fields(stored)
    valid = {r.page_id: (r.accepted, r.reject_reason is None) for r in ops.validate_detail_pages(fields).collect()}
    assert valid == {10: (True, True), 11: (True, True), 12: (False, False)}
    ident = {r.page_id: (r.name, r.street, r.postcode, r.city) for r in ops.identity(fields).collect()}
    assert ident[10] == ("Perjoès & Fils", "146 rue Haute", "49820", "Goudorens")
    assert ident[11] == ("Norlanperot Rogar", "42 chemin", "51980", "Garnaière (51)")
    assert 12 not in ident
    phones = [(r.pos, r.phone_type, r.number) for r in ops.pj_phones(fields).orderBy("pos").collect()]
    assert phones == [(0, "FixedPhone", "05 99 41 12 08"), (1, "Fax", "05 99 41 12 09"), (2, "UnspecifiedPhone", "05 99")]
    facts = ops.company_facts(fields).where("page_id = 11").first()
    assert (facts.creation, facts.siret, facts.type) == ("1957", "00012", "")
    cats = {(r.page_id, r.pos): r.category for r in ops.detail_categories(fields).collect()}
    assert cats[(10, 0)] == "Couvreur"
    assert cats[(11, 0)] == "Taxi"
    assert cats[(11, 1)] == "Auto-école - permis"
