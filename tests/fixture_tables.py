"""A tiny hand-made set of stored tables: two directories listing a few
invented businesses, a small geographic tree and a one-entry dictionary.

All names, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import os

from bizlist.sources.tables import LISTING_FIELDS

ALPHA_A = "runs/AlphaA_demo.csv"
ALPHA_B = "runs/AlphaB_demo.csv"
BETA_A = "runs/BetaA_demo.csv"
BETA_B = "runs/BetaB_demo.csv"


def _listing(source_file, id_, name, address, cp, city, tel1="", tel2=""):
    row = {c: "" for c in LISTING_FIELDS}
    row.update(id=id_, name=name, address=address, cp=cp, city=city, tel1=tel1, tel2=tel2)
    return {"source_file": source_file, **row}


LISTINGS = [
    _listing(ALPHA_A, "0", "Café Léa", "1 rue Haute", "75013", "Paris", tel1="01 99 00 00 01"),
    _listing(ALPHA_A, "1", "Élec Plus", "2 rue Basse", "69003", "Lyon"),
    _listing(ALPHA_A, "2", "Garage Nord", "3 rue Neuve", "75700", "Paris", tel2="01 99 00 00 03"),
    _listing(BETA_A, "0", "bar Léa", "1 rue Haute", "75013", "Paris", tel1="0199000001"),
    _listing(BETA_A, "1", "ELEC PLUS", "9 quai Sud", "99999", "Lyon"),
]

ATTRIBUTES = [
    (ALPHA_B, "0", "FixedPhone", "01 99 00 00 01"),
    (ALPHA_B, "0", "BusinessCategory", "Cafés, bars"),
    (ALPHA_B, "0", "WebSite", "www.lea.example"),
    (ALPHA_B, "1", "BusinessCategory", "Électricité"),
    (ALPHA_B, "2", "Fax", "01 99 00 00 03"),
    (BETA_B, "0", "UnspecifiedPhone", "0199000001"),
    (BETA_B, "0", "MobilePhone", "06 39 98 00 02"),
    (BETA_B, "0", "BusinessCategory", "Bistrot"),
    (BETA_B, "0", "WebSite", "facebook.example/lea"),
    (BETA_B, "1", "WebSite", ""),
    (BETA_B, "7", "Fax", "01 99 00 00 09"),
]

GEO = [
    ("R11", "Île-de-France", "-"),
    ("R82", "Rhône-Alpes", "-"),
    ("D75", "Paris", "R11"),
    ("D69", "Rhône", "R82"),
    ("75000", "Paris", "D75"),
    ("75013", "Paris 13", "D75"),
    ("69003", "Lyon 3", "D69"),
    ("00000", "Divers", "-"),
]


def write_fixture(spark, folder: str) -> str:
    spark.createDataFrame(LISTINGS).select("source_file", *LISTING_FIELDS).write.parquet(
        os.path.join(folder, "extract_listings.parquet")
    )
    spark.createDataFrame(
        [(f, i, t, v, v, "") for f, i, t, v in ATTRIBUTES],
        "source_file string, id string, type string, raw string, clean string, flag string",
    ).write.parquet(os.path.join(folder, "extract_attributes.parquet"))
    spark.createDataFrame(GEO, "id string, name string, parent string").write.parquet(
        os.path.join(folder, "geo_nodes.parquet")
    )
    spark.createDataFrame(
        [(1, "bistrot", "cafés bars")], "line_no int, category_from string, category_to string"
    ).write.parquet(os.path.join(folder, "category_dictionary.parquet"))
    spark.createDataFrame(
        [], "query string, http_status int, body string, fetched_at timestamp"
    ).write.parquet(os.path.join(folder, "geocode_replies.parquet"))
    return folder
