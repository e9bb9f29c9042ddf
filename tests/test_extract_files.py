"""Reading raw CSV extracts, including odd lines written for the test."""

from __future__ import annotations

from bizlist.sources.extracts import discover_sources, keyed_listings, quarantine_lines, read_extract_files

HEADER_A = "ID;NAME;ADDRESS;CP;CITY;CREATION;SIRET;TYPE;COUNT;OWNER;TEL1;TEL2;TEL3;TEL4;MAIL;WEB1;WEB2;WEB3;WEB4;HOURS;BUSINESS;ADDITIONAL"


def _line(*fields):
    return ";".join('"' + f.replace('"', '""') + '"' for f in fields)


def test_read_and_key_csv_extracts(spark, tmp_path):
    folder = tmp_path / "extracts"
    folder.mkdir()
    # Made-up businesses: a quoted name, a description over two lines, a
    # short line and a repeated header.
    rows = [
        _line("0", 'Le "Bon" Coin', "1 rue A", "75001", "Paris", "", "", "", "", "", "01 99 00 00 01",
              *[""] * 8, "Mo 09:00-12:00", "Bistrot", "ligne un\nligne deux"),
        _line("1", "  Chez  Léa ", "", "01000", "Bourg", *[""] * 5, " ", "", *[""] * 10),
        '"2";"Court"',
        HEADER_A,
    ]
    (folder / "pjA_bistrot-Saint Aubin+.csv").write_text(HEADER_A + "\n" + "\n".join(rows) + "\n", encoding="utf-8")
    (folder / "pjB_bistrot-Saint Aubin+.csv").write_text(
        "ID;TYPE;RAW;CLEAN;FLAG\n" + _line("0", "FixedPhone", "01 99 00 00 01", "01 99 00 00 01", "") + "\n",
        encoding="utf-8",
    )
    listings = read_extract_files(spark, [str(folder / "pjA_bistrot-Saint Aubin+.csv")], "A", root=str(folder))
    attributes = read_extract_files(spark, [str(folder / "pjB_bistrot-Saint Aubin+.csv")], "B", root=str(folder))
    assert listings.count() == 4
    sources = discover_sources(listings, attributes)
    assert [tuple(r) for r in sources.collect()] == [
        (0, "TB_PJ_A_BISTROT_SAINT_AUBIN_", "pjA_bistrot-Saint Aubin+.csv", "pjB_bistrot-Saint Aubin+.csv")
    ]
    keyed = {r.id: r for r in keyed_listings(listings, sources).collect()}
    assert set(keyed) == {"00-0", "00-1"}
    assert keyed["00-0"].name == 'Le "Bon" Coin' and keyed["00-0"].additional == "ligne un\nligne deux"
    assert keyed["00-0"].merge_key == "0199000001"
    assert keyed["00-1"].merge_key == "_Chez_Léa_"
    bad = sorted((r.id, r.reason) for r in quarantine_lines(listings, attributes, sources).collect())
    assert [b[0] for b in bad] == ["2", "ID"]
