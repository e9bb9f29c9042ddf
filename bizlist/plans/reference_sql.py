"""Reference SQL for DuckDB: independent statements of what jobs return.

Each constant is a complete DuckDB query over the stored tables registered
as views under their own names (``extract_listings``, ``geo_nodes`` …).
The tests run them next to the Spark jobs and compare the rows.  They are
written from the job definitions, not from the Spark code: whitespace is the
Unicode class, ``fold`` is DuckDB's ``strip_accents`` after ``ß`` → ``s``
and trailing-space trimming, upper-cased.
"""

WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def _fold(x: str) -> str:
    return f"upper(strip_accents(rtrim(replace({x}, 'ß', 's'), ' ')))"


def _blank(x: str) -> str:
    return f"regexp_matches({x}, '^{WS}*$')"


_FIELDS = (
    "name, address, cp, city, creation, siret, type, count, owner, tel1, tel2, tel3, tel4, "
    "mail, web1, web2, web3, web4, hours, business, additional"
)

SOURCES_CTE = f"""
a_files AS (
  SELECT DISTINCT source_file AS path_a FROM extract_listings
  WHERE regexp_extract(source_file, '([^/]*)$', 1) LIKE '%A\\_%' ESCAPE '\\'
),
pairs AS (
  SELECT path_a,
         regexp_extract(path_a, '^(.*/)?', 0)
           || regexp_replace(regexp_extract(path_a, '([^/]*)$', 1), '^(.*?)A_', '\\1B_') AS path_b,
         regexp_extract(path_a, '^(.*/)?', 0)
           || regexp_replace(regexp_extract(path_a, '([^/]*)$', 1), '^(.*?)A_', '\\1_A_') AS marked
  FROM a_files
),
sources AS (
  SELECT CAST(row_number() OVER (ORDER BY path_a) - 1 AS INTEGER) AS source_id,
         'TB_' || regexp_replace(upper(regexp_replace(marked, '\\.csv$', '')), '[^A-Za-z0-9]', '_', 'g') AS label,
         path_a, path_b
  FROM pairs WHERE path_b IN (SELECT source_file FROM extract_attributes)
)"""

KEYED_CTE = SOURCES_CTE + f""",
good AS (
  SELECT s.source_id, l.* FROM extract_listings l JOIN sources s ON l.source_file = s.path_a
  WHERE l.id IS NOT NULL AND l.name IS NOT NULL AND l.address IS NOT NULL AND l.cp IS NOT NULL
    AND l.city IS NOT NULL AND l.creation IS NOT NULL AND l.siret IS NOT NULL AND l.type IS NOT NULL
    AND l.count IS NOT NULL AND l.owner IS NOT NULL AND l.tel1 IS NOT NULL AND l.tel2 IS NOT NULL
    AND l.tel3 IS NOT NULL AND l.tel4 IS NOT NULL AND l.mail IS NOT NULL AND l.web1 IS NOT NULL
    AND l.web2 IS NOT NULL AND l.web3 IS NOT NULL AND l.web4 IS NOT NULL AND l.hours IS NOT NULL
    AND l.business IS NOT NULL AND l.additional IS NOT NULL
    AND NOT (l.id = 'ID' AND l.name = 'NAME' AND l.address = 'ADDRESS' AND l.cp = 'CP' AND l.city = 'CITY'
      AND l.creation = 'CREATION' AND l.siret = 'SIRET' AND l.type = 'TYPE' AND l.count = 'COUNT'
      AND l.owner = 'OWNER' AND l.tel1 = 'TEL1' AND l.tel2 = 'TEL2' AND l.tel3 = 'TEL3' AND l.tel4 = 'TEL4'
      AND l.mail = 'MAIL' AND l.web1 = 'WEB1' AND l.web2 = 'WEB2' AND l.web3 = 'WEB3' AND l.web4 = 'WEB4'
      AND l.hours = 'HOURS' AND l.business = 'BUSINESS' AND l.additional = 'ADDITIONAL')
),
keyed0 AS (
  SELECT source_id, printf('%02d', source_id) || '-' || id AS id,
    CASE WHEN NOT {_blank('tel1')} THEN regexp_replace(tel1, '{WS}', '', 'g')
         WHEN NOT {_blank('tel2')} THEN regexp_replace(tel2, '{WS}', '', 'g')
         ELSE substr(regexp_replace(name, '{WS}+', '_', 'g'), 1, 30) END AS merge_key,
    {_FIELDS}
  FROM good
),
keyed AS (SELECT source_id, id, merge_key, {_fold('merge_key')} AS key, {_FIELDS} FROM keyed0)"""

DISCOVER_SOURCES_SQL = f"WITH {SOURCES_CTE} SELECT source_id, label, path_a, path_b FROM sources"

LOAD_KEYED_LISTINGS_SQL = f"WITH {KEYED_CTE} SELECT * FROM keyed"


def _ci_max(c: str) -> str:
    return f"arg_max({c}, {_fold(c)} || chr(1) || {c})"


MERGE_ENTITIES_SQL = f"""WITH {KEYED_CTE}
SELECT key, min(id) AS id, {_ci_max('merge_key')} AS merge_key,
  {', '.join(f'{_ci_max(c)} AS {c}' for c in _FIELDS.split(', '))}
FROM keyed GROUP BY key"""

DEDUPE_PER_SOURCE_SQL = f"""WITH {KEYED_CTE}
SELECT source_id, key, min(id) AS id, {_ci_max('merge_key')} AS merge_key, {_ci_max('name')} AS name,
  {_ci_max('address')} AS address, {_ci_max('cp')} AS cp
FROM keyed GROUP BY source_id, key"""

KEYED_ATTRIBUTES_CTE = KEYED_CTE + f""",
battr AS (
  SELECT s.source_id, printf('%02d', s.source_id) || '-' || b.id AS id, b.type, b.raw, b.clean
  FROM extract_attributes b JOIN sources s ON b.source_file = s.path_b
  WHERE b.id IS NOT NULL AND b.type IS NOT NULL AND b.raw IS NOT NULL AND b.clean IS NOT NULL AND b.flag IS NOT NULL
),
idkeys AS (SELECT id, max(merge_key) AS merge_key FROM keyed GROUP BY id),
kattr AS (
  SELECT b.source_id, b.id, coalesce(k.merge_key, '') AS merge_key,
         {_fold("coalesce(k.merge_key, '')")} AS key, b.type, b.raw, b.clean
  FROM battr b LEFT JOIN idkeys k ON b.id = k.id
)"""

KEYED_ATTRIBUTES_SQL = f"WITH {KEYED_ATTRIBUTES_CTE} SELECT * FROM kattr"

PHONE_ROLLUP_SQL = f"""WITH {KEYED_ATTRIBUTES_CTE},
ph AS (
  SELECT key, clean, {_fold(f"regexp_replace(clean, '{WS}', '', 'g')")} = key AS prim FROM kattr
  WHERE (upper(type) LIKE '%PHONE' OR upper(type) = 'FAX') AND clean <> ''
)
SELECT key,
  coalesce(max(clean) FILTER (WHERE prim), '') AS telephone,
  coalesce(array_to_string(list_sort(list_distinct(list(clean) FILTER (WHERE NOT prim))), '|'), '') AS telephone_additional
FROM ph GROUP BY key"""

WEBSITE_ROLLUP_SQL = f"""WITH {KEYED_ATTRIBUTES_CTE}
SELECT key, array_to_string(list_sort(list_distinct(list(clean))), '|') AS web
FROM kattr WHERE upper(type) = 'WEBSITE' AND clean <> '' GROUP BY key"""

REPAIR_POSTCODES_SQL = f"""WITH {KEYED_CTE},
ids AS (SELECT DISTINCT {_fold('id')} AS gid FROM geo_nodes),
lines AS (
  SELECT key, cp,
    CASE WHEN {_fold('cp')} IN (SELECT gid FROM ids) THEN cp
         WHEN {_fold("substr(cp, 1, 2) || '000'")} IN (SELECT gid FROM ids) THEN substr(cp, 1, 2) || '000'
         ELSE '00000' END AS rep
  FROM keyed
)
SELECT key, {_ci_max('cp')} AS cp, {_ci_max('rep')} AS cp_repaired FROM lines GROUP BY key"""

HARVEST_COUNTS_SQL = """WITH l AS (
  SELECT source_file, CASE WHEN id LIKE '%-%' THEN regexp_extract(id, '^(.*)-', 1) ELSE '' END AS partition_id
  FROM extract_listings WHERE id IS NOT NULL AND id <> 'ID'
)
SELECT source_file, partition_id, count(*) AS listings FROM l GROUP BY source_file, partition_id
UNION ALL
SELECT source_file, NULL, count(*) FROM l GROUP BY source_file"""

ATTRIBUTE_TYPE_MIX_SQL = """SELECT regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*?)B_', 1) AS profile,
  type, count(*) AS rows, count(*) FILTER (WHERE clean IS NULL OR clean = '') AS empty
FROM extract_attributes GROUP BY ALL"""

TOP_MERGE_KEYS_SQL = f"""WITH {KEYED_CTE},
c AS (SELECT key, count(*) AS lines FROM keyed GROUP BY key),
t AS (SELECT count(*) AS total FROM keyed)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, key) AS INTEGER) AS rank, key, lines, lines / total AS share
FROM c, t ORDER BY lines DESC, key LIMIT 20"""

DUPLICATE_LISTING_GROUPS_SQL = f"""WITH {KEYED_CTE}
SELECT key, count(*) AS lines, count(DISTINCT source_id) AS sources, count(DISTINCT {_fold('name')}) AS names
FROM keyed GROUP BY key HAVING count(*) >= 2"""

GEOCODE_OUTCOMES_SQL = """WITH r AS (
  SELECT query, http_status, body,
    CASE WHEN body IS NULL THEN NULL ELSE TRY(json(body)) END AS j
  FROM geocode_replies
),
o AS (
  SELECT query,
    CASE WHEN http_status <> 200 THEN 'http_error'
         WHEN j IS NULL OR json_type(j, '$.status') IS DISTINCT FROM 'VARCHAR' THEN 'malformed'
         WHEN json_extract_string(j, '$.status') = 'OK'
              AND json_type(j, '$.results[0].geometry.location.lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              AND json_type(j, '$.results[0].geometry.location.lng') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           THEN 'ok'
         WHEN json_extract_string(j, '$.status') = 'OK' THEN 'ok_unusable'
         ELSE json_extract_string(j, '$.status') END AS outcome
  FROM r
)
SELECT outcome, count(*) AS replies, count(DISTINCT query) AS queries FROM o GROUP BY outcome"""

GEO_SLUGS_SQL = f"""WITH n AS (
  SELECT id, name, parent,
    lower(replace(regexp_replace(regexp_replace(strip_accents(trim(regexp_replace(name, '{WS}+', ' ', 'g'))),
      '[^\\p{{L}}\\p{{N}}_]+', '-', 'g'), '-$', ''), '_', '-'))
      || CASE WHEN length(id) = 5 THEN '-' || id ELSE '' END AS slug
  FROM geo_nodes
),
p AS (SELECT id, min(slug) AS s FROM n GROUP BY id)
SELECT n.id, n.name, n.parent, n.slug, coalesce(p.s, '-') AS slug_parent FROM n LEFT JOIN p ON n.parent = p.id"""


def _clean_cat(x: str) -> str:
    return (
        f"lower(trim(regexp_replace(regexp_replace({x}, '{WS}+', ' ', 'g'), "
        "'[^\\p{L}\\p{N}_ '']', '', 'g')))"
    )


def _norm(x: str) -> str:
    return f"upper(strip_accents(trim(regexp_replace({x}, '{WS}+', ' ', 'g'))))"


DICT_CTE = f"""
dict0 AS (
  SELECT regexp_replace({_clean_cat('category_from')}, ' +', ' ', 'g') AS src,
         {_clean_cat('category_to')} AS dst, line_no
  FROM category_dictionary
),
dict AS (SELECT src, arg_max(dst, line_no) AS dst FROM dict0 GROUP BY src)"""

CATS_CTE = KEYED_ATTRIBUTES_CTE + "," + DICT_CTE + f""",
cats AS (
  SELECT key, {_clean_cat('clean')} AS c FROM kattr WHERE type = 'BusinessCategory'
),
mapped AS (
  SELECT cats.key, cats.c, coalesce(dict.dst, cats.c) AS m
  FROM cats LEFT JOIN dict ON regexp_replace(cats.c, ' +', ' ', 'g') = dict.src
)"""

CATEGORY_ROLLUP_SQL = f"""WITH {CATS_CTE}
SELECT key, coalesce(array_to_string(list_sort(list_distinct(list(m) FILTER (WHERE m <> ''))), '|'), '') AS categories
FROM mapped GROUP BY key"""

SOCIAL_LINKS_SQL = f"""WITH {KEYED_ATTRIBUTES_CTE}
SELECT key, array_to_string(list_sort(list_distinct(list(clean))), '|') AS links
FROM kattr
WHERE type = 'WebSite' AND clean <> ''
  AND regexp_matches(lower(clean), 'facebook|linkedin|twitter|snapchat|instagram|plus\\.google')
GROUP BY key"""

UNMAPPED_CATEGORIES_SQL = f"""WITH {CATS_CTE},
u AS (
  SELECT key, regexp_replace(c, ' +', ' ', 'g') AS category FROM cats
  WHERE regexp_replace(c, ' +', ' ', 'g') <> ''
    AND regexp_replace(c, ' +', ' ', 'g') NOT IN (SELECT src FROM dict)
)
SELECT category, count(*) AS attributes, count(DISTINCT key) AS entities FROM u GROUP BY category"""

REFRESH_CATEGORY_MAP_SQL = f"""WITH {CATS_CTE},
ent AS (SELECT DISTINCT key FROM keyed),
new AS (
  SELECT DISTINCT c FROM cats WHERE key IN (SELECT key FROM ent)
    AND regexp_replace(c, ' +', ' ', 'g') NOT IN (SELECT src FROM dict)
),
m AS (SELECT src AS category_from, dst AS category_to FROM dict UNION ALL SELECT c, c FROM new)
SELECT category_from, category_to, row_number() OVER (ORDER BY category_from) AS rank FROM m"""

FIELD_FILL_RATES_SQL = """SELECT source_file, column_name, count(*) FILTER (WHERE filled) AS filled, count(*) AS lines
FROM (
  UNPIVOT (
    SELECT source_file, """ + ", ".join(
    f"{c} IS NOT NULL AND NOT regexp_matches({c}, '^{WS}*$') AS {c}"
    for c in ["id"] + _FIELDS.split(", ")
) + """ FROM extract_listings
  ) ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE filled
) GROUP BY source_file, column_name"""

ORPHAN_ATTRIBUTES_SQL = f"""WITH {KEYED_ATTRIBUTES_CTE}
SELECT source_id, id, type, clean FROM kattr WHERE id NOT IN (SELECT id FROM keyed)"""

POSTCODE_REPAIR_SUMMARY_SQL = f"""WITH {KEYED_CTE},
ids AS (SELECT DISTINCT {_fold('id')} AS gid FROM geo_nodes),
lines AS (
  SELECT source_id,
    CASE WHEN {_fold('cp')} IN (SELECT gid FROM ids) THEN 'known'
         WHEN {_fold("substr(cp, 1, 2) || '000'")} IN (SELECT gid FROM ids) THEN 'fallback'
         ELSE 'unknown' END AS how
  FROM keyed
)
SELECT s.source_id,
  count(l.how) FILTER (WHERE l.how = 'known') AS known,
  count(l.how) FILTER (WHERE l.how = 'fallback') AS fallback,
  count(l.how) FILTER (WHERE l.how = 'unknown') AS unknown
FROM sources s LEFT JOIN lines l ON s.source_id = l.source_id GROUP BY s.source_id"""

SOURCE_EXCLUSIVE_ENTITIES_SQL = f"""WITH {KEYED_CTE},
ks AS (SELECT DISTINCT key, source_id FROM keyed),
n AS (SELECT key, count(*) AS n FROM ks GROUP BY key)
SELECT s.source_id, s.label,
  count(ks.key) AS entities,
  count(ks.key) FILTER (WHERE n.n = 1) AS exclusive
FROM sources s LEFT JOIN ks ON s.source_id = ks.source_id LEFT JOIN n ON ks.key = n.key
GROUP BY s.source_id, s.label"""

SOURCE_OVERLAP_PAIRS_SQL = f"""WITH {KEYED_CTE},
ks AS (SELECT DISTINCT key, source_id FROM keyed)
SELECT a.source_id AS source_a, b.source_id AS source_b, count(*) AS shared
FROM ks a JOIN ks b ON a.key = b.key AND a.source_id < b.source_id
GROUP BY a.source_id, b.source_id"""

NAME_KEYED_NAMESAKES_SQL = f"""WITH {KEYED_CTE},
k AS (
  SELECT key, {_blank('tel1')} AND {_blank('tel2')} AS named,
    CASE WHEN length(regexp_replace(cp, '^{WS}+|{WS}+$', '', 'g')) >= 2
         THEN substr(regexp_replace(cp, '^{WS}+|{WS}+$', '', 'g'), 1, 2) END AS d
  FROM keyed
)
SELECT key, count(DISTINCT d) AS departments, count(*) AS lines FROM k GROUP BY key
HAVING bool_and(named) AND count(DISTINCT d) >= 2"""

SHARED_PHONE_NAMES_SQL = f"""WITH {KEYED_CTE},
lines AS (SELECT row_number() OVER () AS line, * FROM keyed),
ph AS (
  SELECT DISTINCT line, name, phone FROM (
    SELECT line, name, unnest([tel1, tel2, tel3, tel4]) AS t FROM lines
  ), LATERAL (SELECT regexp_replace(t, '{WS}', '', 'g') AS phone)
  WHERE NOT {_blank('t')}
)
SELECT phone, count(DISTINCT {_fold('name')}) AS names, count(DISTINCT line) AS lines
FROM ph GROUP BY phone HAVING count(DISTINCT {_fold('name')}) >= 5"""

FIELD_CONFLICTS_SQL = f"""WITH {KEYED_CTE},
n AS (
  SELECT key,
    CASE WHEN NOT {_blank('cp')} THEN {_fold(f"trim(regexp_replace(cp, '{WS}+', ' ', 'g'))")} END AS c,
    CASE WHEN NOT {_blank('address')} THEN {_fold(f"trim(regexp_replace(address, '{WS}+', ' ', 'g'))")} END AS a,
    CASE WHEN NOT {_blank('city')} THEN {_fold(f"trim(regexp_replace(city, '{WS}+', ' ', 'g'))")} END AS t
  FROM keyed
)
SELECT key, count(DISTINCT c) AS cps, count(DISTINCT a) AS addresses, count(DISTINCT t) AS cities
FROM n GROUP BY key HAVING count(DISTINCT c) > 1 OR count(DISTINCT a) > 1 OR count(DISTINCT t) > 1"""

EXACT_DUPLICATE_LINES_SQL = """SELECT source_file, id, name, count(*) AS copies FROM extract_listings
GROUP BY ALL HAVING count(*) >= 2""".replace(
    "GROUP BY ALL",
    "GROUP BY source_file, id, name, address, cp, city, creation, siret, type, count, owner, tel1, tel2, "
    "tel3, tel4, mail, web1, web2, web3, web4, hours, business, additional",
)

EMAIL_DOMAIN_COUNTS_SQL = f"""WITH {KEYED_ATTRIBUTES_CTE},
e AS (SELECT key, lower(trim(regexp_extract(clean, '@([^@]*)$', 1))) AS domain FROM kattr
      WHERE type = 'Email' AND clean LIKE '%@%')
SELECT domain, count(*) AS attributes, count(DISTINCT key) AS entities FROM e GROUP BY domain"""

WEBSITE_HOST_COUNTS_SQL = f"""WITH {KEYED_ATTRIBUTES_CTE},
w AS (
  SELECT key, regexp_replace(regexp_extract(regexp_replace(lower(trim(clean)), '^.*?://', ''), '^([^/?#]*)', 1),
                             '^www\\.', '') AS host
  FROM kattr WHERE type = 'WebSite' AND NOT {_blank('clean')}
)
SELECT host, count(*) AS attributes, count(DISTINCT key) AS entities FROM w GROUP BY host"""

OPENING_HOURS_BY_DAY_SQL = (
    "WITH " + KEYED_CTE + """,
ent AS (SELECT key, """ + _ci_max("hours") + """ AS hours FROM keyed GROUP BY key),
e AS (SELECT key, unnest(string_split(hours, '|')) AS entry FROM ent)
SELECT ent.key, """ + ", ".join(
        f"coalesce((SELECT string_agg(regexp_extract(entry, '^{code}{WS}+(\\d\\d:\\d\\d-\\d\\d:\\d\\d)', 1), ' ') "
        f"FROM (SELECT entry, row_number() OVER () AS rn FROM e WHERE e.key = ent.key) "
        f"WHERE regexp_matches(entry, '^{code}{WS}+\\d\\d:\\d\\d-\\d\\d:\\d\\d')), '') AS {day}"
        for code, day in [("Mo", "monday"), ("Tu", "tuesday"), ("We", "wednesday"), ("Th", "thursday"),
                          ("Fr", "friday"), ("Sa", "saturday"), ("Su", "sunday")]
    ) + " FROM ent"
)

LATE_PAGES_SQL = """WITH h AS (
  SELECT page_id, profile, fetched_at,
    max(fetched_at) OVER (ORDER BY page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
  FROM stored_pages
)
SELECT page_id, profile, fetched_at,
  CAST(floor((epoch_us(horizon) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM h WHERE epoch_us(horizon) - epoch_us(fetched_at) > 3600000000"""

GEO_ANCESTOR_PATHS_SQL = """WITH RECURSIVE par AS (SELECT id, min(parent) AS parent FROM geo_nodes GROUP BY id),
walk(id, cur, path, ids, depth, ending) AS (
  SELECT id, id, id, [id], 0, CAST(NULL AS VARCHAR) FROM par
  UNION ALL
  SELECT w.id,
    CASE WHEN p.parent = '-' OR p.parent NOT IN (SELECT id FROM par) OR list_contains(w.ids, p.parent)
         THEN w.cur ELSE p.parent END,
    CASE WHEN p.parent = '-' OR p.parent NOT IN (SELECT id FROM par) OR list_contains(w.ids, p.parent)
         THEN w.path ELSE w.path || '>' || p.parent END,
    CASE WHEN p.parent = '-' OR p.parent NOT IN (SELECT id FROM par) OR list_contains(w.ids, p.parent)
         THEN w.ids ELSE list_append(w.ids, p.parent) END,
    CASE WHEN p.parent = '-' OR p.parent NOT IN (SELECT id FROM par) OR list_contains(w.ids, p.parent)
         THEN w.depth ELSE w.depth + 1 END,
    CASE WHEN p.parent = '-' THEN 'root'
         WHEN p.parent NOT IN (SELECT id FROM par) THEN 'dangling'
         WHEN list_contains(w.ids, p.parent) THEN 'cycle' END
  FROM walk w JOIN par p ON w.cur = p.id WHERE w.ending IS NULL
)
SELECT id, path, CAST(depth AS INTEGER) AS depth, cur AS top, ending FROM walk WHERE ending IS NOT NULL"""


def _slug(x: str) -> str:
    return (
        f"lower(replace(regexp_replace(regexp_replace(strip_accents(trim(regexp_replace({x}, '{WS}+', ' ', 'g'))), "
        "'[^\\p{L}\\p{N}_]+', '-', 'g'), '-$', ''), '_', '-'))"
    )


def _clean_field(x: str) -> str:
    inner = f"regexp_replace(regexp_replace({x}, '^[.;,:]', ''), '[;,:](\\n?)$', '\\1')"
    return f"trim(regexp_replace({inner}, '{WS}+', ' ', 'g'))"


ENTITY_REPAIR_CTE = KEYED_CTE + f""",
ids AS (SELECT DISTINCT {_fold('id')} AS gid FROM geo_nodes),
lines AS (
  SELECT *,
    CASE WHEN {_fold('cp')} IN (SELECT gid FROM ids) THEN cp
         WHEN {_fold("substr(cp, 1, 2) || '000'")} IN (SELECT gid FROM ids) THEN substr(cp, 1, 2) || '000'
         ELSE '00000' END AS rep
  FROM keyed
),
ent AS (
  SELECT key, min(id) AS id, {_ci_max('name')} AS name, {_ci_max('address')} AS address,
    {_ci_max('city')} AS city, {_ci_max('additional')} AS additional, {_ci_max('rep')} AS cp_repaired
  FROM lines GROUP BY key
),
slugs AS (
  SELECT id AS gid, name AS gname, parent,
    {_slug('name')} || CASE WHEN length(id) = 5 THEN '-' || id ELSE '' END AS slug
  FROM geo_nodes
)"""

ITEM_COORDINATES_SQL = ENTITY_REPAIR_CTE.join(["WITH ", ""]) + f""",
addr AS (
  SELECT key, regexp_replace(address || ', ' || cp_repaired || ' ' || city, '([;,:.])[;,:.]', '\\1', 'g') AS address
  FROM ent
),
q AS (
  SELECT key, address,
    trim(regexp_replace(CASE WHEN regexp_matches(address, '98000{WS}+MONACO') THEN address
                             ELSE address || ' france' END, '{WS}+', ' ', 'g')) AS query
  FROM addr
),
best AS (
  SELECT query, arg_min(struct_pack(s := http_status, b := body), struct_pack(t := -epoch_us(fetched_at), s := http_status, nb := body IS NOT NULL, b := body)) AS r
  FROM geocode_replies GROUP BY query
),
parsed AS (
  SELECT query, r.s AS s, TRY(json(r.b)) AS j FROM best
),
hits AS (
  SELECT query,
    s = 200 AND json_extract_string(j, '$.status') = 'OK'
      AND json_type(j, '$.status') = 'VARCHAR'
      AND json_type(j, '$.results[0].geometry.location.lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
      AND json_type(j, '$.results[0].geometry.location.lng') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AS hit,
    CAST(json_extract(j, '$.results[0].geometry.location.lat') AS DOUBLE) AS lat,
    CAST(json_extract(j, '$.results[0].geometry.location.lng') AS DOUBLE) AS lng
  FROM parsed
)
SELECT q.key, q.address, q.query,
  CASE WHEN coalesce(h.hit, false) THEN h.lat END AS latitude,
  CASE WHEN coalesce(h.hit, false) THEN h.lng END AS longitude,
  CASE WHEN coalesce(h.hit, false) THEN '1' ELSE '0' END AS streetview
FROM q LEFT JOIN hits h ON q.query = h.query"""

ATTACH_ITEM_LOCATIONS_SQL = ENTITY_REPAIR_CTE.join(["WITH ", ""]) + """
SELECT ent.key, coalesce(slugs.slug, '') AS location_slug FROM ent LEFT JOIN slugs ON slugs.gid = ent.cp_repaired"""

ITEM_EXPORT_ORDER_SQL = ENTITY_REPAIR_CTE.join(["WITH ", ""]) + f""",
loc AS (SELECT ent.*, coalesce(slugs.slug, '') AS location_slug FROM ent LEFT JOIN slugs ON slugs.gid = ent.cp_repaired)
SELECT key, location_slug, row_number() OVER (ORDER BY {_fold('name')}, cp_repaired, id, location_slug) AS rank FROM loc"""

EXPORT_LOCATIONS_SQL = ENTITY_REPAIR_CTE.join(["WITH ", ""]) + """,
ps AS (SELECT gid, min(slug) AS s FROM slugs GROUP BY gid),
g AS (SELECT slugs.*, coalesce(ps.s, '-') AS slug_parent FROM slugs LEFT JOIN ps ON slugs.parent = ps.gid),
used AS (SELECT * FROM g WHERE gid IN (SELECT cp_repaired FROM ent)),
l2 AS (SELECT * FROM g WHERE gid IN (SELECT parent FROM used)),
l3 AS (SELECT * FROM g WHERE gid IN (SELECT parent FROM l2)),
u AS (SELECT * FROM used UNION SELECT * FROM l2 UNION SELECT * FROM l3),
r AS (
  SELECT slug, CASE WHEN length(gid) < 5 THEN gname ELSE gname || ' (' || gid || ')' END AS name, '' AS description,
    slug_parent AS parent,
    min(CASE WHEN parent = '-' THEN 0 WHEN gid LIKE 'D%' THEN 1 ELSE 2 END) AS t, min(gid) AS i
  FROM u GROUP BY ALL
)
SELECT slug, name, description, parent, row_number() OVER (ORDER BY t, i, slug, name) AS rank FROM r"""

ASSIGN_ITEM_SLUGS_SQL = ENTITY_REPAIR_CTE.join(["WITH ", ""]) + f""",
b AS (
  SELECT key, id, cp_repaired, {_fold('name')} AS fn, {_slug('name')} AS bare,
    {_slug("name || '-' || cp_repaired")} AS pc FROM ent
),
r AS (SELECT *, row_number() OVER (PARTITION BY bare ORDER BY fn, cp_repaired, id) AS rn FROM b),
k AS (
  SELECT *, CASE WHEN rn > 1 THEN count(*) FILTER (WHERE rn > 1) OVER (
      PARTITION BY bare, pc ORDER BY fn, cp_repaired, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS k
  FROM r
),
n AS (
  SELECT *, count(*) FILTER (WHERE rn > 1 AND k > 1) OVER (
      PARTITION BY bare ORDER BY fn, cp_repaired, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS n
  FROM k
)
SELECT key, CASE WHEN rn = 1 THEN bare WHEN k = 1 THEN pc ELSE bare || '-' || CAST(n AS VARCHAR) END AS post_name
FROM n"""

ITEM_TEXT_FIELDS_SQL = ENTITY_REPAIR_CTE.join(["WITH ", ""]) + f"""
SELECT key, {_clean_field('name')} AS post_title, 'publish' AS post_status,
  {_clean_field('additional')} AS post_content, {_clean_field('substr(additional, 1, 100)')} AS post_excerpt,
  '2026-07-31 00:00:00' AS post_date
FROM ent"""

CATEGORY_COUNTS_BY_DEPARTMENT_SQL = CATS_CTE.join(["WITH ", ""]) + f""",
ids AS (SELECT DISTINCT {_fold('id')} AS gid FROM geo_nodes),
lines AS (
  SELECT key,
    CASE WHEN {_fold('cp')} IN (SELECT gid FROM ids) THEN cp
         WHEN {_fold("substr(cp, 1, 2) || '000'")} IN (SELECT gid FROM ids) THEN substr(cp, 1, 2) || '000'
         ELSE '00000' END AS rep
  FROM keyed
),
ent AS (SELECT key, {_ci_max('rep')} AS cp_repaired FROM lines GROUP BY key),
roll AS (
  SELECT key, list_sort(list_distinct(list(m) FILTER (WHERE m <> ''))) AS cs FROM mapped GROUP BY key
),
dept_pairs AS (
  SELECT CASE WHEN ent.cp_repaired = '00000' THEN '00' ELSE substr(ent.cp_repaired, 1, 2) END AS department,
    unnest(roll.cs) AS category, roll.key
  FROM roll JOIN ent ON roll.key = ent.key WHERE roll.cs IS NOT NULL
)
SELECT department, category, count(DISTINCT key) AS entities FROM dept_pairs GROUP BY department, category"""

CITY_POSTCODE_MISMATCH_SQL = KEYED_CTE.join(["WITH ", ""]) + f"""
SELECT k.id, k.cp, k.city FROM keyed k
WHERE k.cp IN (SELECT id FROM geo_nodes)
  AND NOT EXISTS (SELECT 1 FROM geo_nodes g WHERE g.id = k.cp AND {_norm('g.name')} = {_norm('k.city')})"""

SORTED_EXTRACT_ORDER_SQL = """WITH l AS (
  SELECT * FROM extract_listings WHERE """ + " AND ".join(
    f"{c} IS NOT NULL" for c in ["id"] + _FIELDS.split(", ")
) + """
)
SELECT source_file,
  row_number() OVER (PARTITION BY source_file ORDER BY
    CASE WHEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '-([^-]*?)(\\.csv)?$', 1) = 'france'
         THEN substr(id, 1, 3) ELSE '' END,
    lower(name),
    CASE WHEN regexp_matches(id, '^[0-9]+$') THEN 0 ELSE 1 END,
    CASE WHEN regexp_matches(id, '^[0-9]+$') THEN CAST(id AS DECIMAL(38, 0)) END,
    id) AS rank,
  id, name
FROM l"""

ENTITY_SOURCES_SQL = KEYED_CTE.join(["WITH ", ""]) + """,
e AS (SELECT key, min(id) AS id FROM keyed GROUP BY key)
SELECT DISTINCT k.key, k.source_id, e.id, s.label FROM keyed k JOIN e ON k.key = e.key JOIN sources s ON k.source_id = s.source_id"""

REPAIR_OCR_EMAILS_SQL = f"""SELECT page_id,
  {_clean_field(f"regexp_replace(regexp_replace(regexp_replace(replace(ocr_text, 'Qﬁ', '@'), '{WS}', '', 'g'), '[‒-―]', '-', 'g'), '([^.])(com|fr|net)$', '\\1.\\2')")} AS email
FROM email_captures"""

CATEGORY_MAP_CLOSURE_SQL = "WITH RECURSIVE " + DICT_CTE.strip() + """,
walk(category_from, cur, seen, hops, done) AS (
  SELECT src, src, [src], 0, false FROM dict
  UNION ALL
  SELECT w.category_from,
    CASE WHEN stop THEN w.cur ELSE d.dst END,
    CASE WHEN stop THEN w.seen ELSE list_append(w.seen, regexp_replace(d.dst, ' +', ' ', 'g')) END,
    CASE WHEN stop THEN w.hops ELSE w.hops + 1 END,
    stop
  FROM walk w
  LEFT JOIN dict d ON regexp_replace(w.cur, ' +', ' ', 'g') = d.src AND d.src <> d.dst,
  LATERAL (SELECT d.dst IS NULL OR list_contains(w.seen, regexp_replace(d.dst, ' +', ' ', 'g')) AS stop)
  WHERE NOT w.done
)
SELECT category_from, cur AS final, CAST(hops AS INTEGER) AS hops FROM walk WHERE done"""


_A_NULL = " OR ".join(f"l.{c} IS NULL" for c in ["id"] + _FIELDS.split(", "))
_A_HEADER = " AND ".join(f"l.{c} = '{c.upper()}'" for c in ["id"] + _FIELDS.split(", "))
_B_NULL = " OR ".join(f"b.{c} IS NULL" for c in ["id", "type", "raw", "clean", "flag"])

QUARANTINE_EXTRACT_LINES_SQL = "WITH " + SOURCES_CTE + f"""
SELECT l.source_file, l.id,
  CASE WHEN {_A_NULL} THEN 'short line: a field is missing' ELSE 'stray header line' END AS reason
FROM extract_listings l WHERE l.source_file IN (SELECT path_a FROM sources)
  AND (({_A_NULL}) OR ({_A_HEADER}))
UNION ALL
SELECT b.source_file, b.id, 'short line: a field is missing'
FROM extract_attributes b WHERE b.source_file IN (SELECT path_b FROM sources) AND ({_B_NULL})"""

_COORDS_CTES, _COORDS_SELECT = ITEM_COORDINATES_SQL.split("\nSELECT q.key", 1)

MERGE_RECAP_SQL = _COORDS_CTES + """,
coords AS (SELECT q.key""" + _COORDS_SELECT + """
),
per_source AS (
  SELECT 'lines:' || s.label AS metric, count(k.id) AS value
  FROM sources s LEFT JOIN keyed k ON s.source_id = k.source_id GROUP BY s.label
),
totals AS (
  SELECT (SELECT count(*) FROM keyed) AS total, (SELECT count(DISTINCT key) FROM keyed) AS merged,
         (SELECT count(*) FROM coords WHERE streetview = '1') AS geocoded
)
SELECT metric, value FROM per_source
UNION ALL SELECT 'total', total FROM totals
UNION ALL SELECT 'merged', merged FROM totals
UNION ALL SELECT 'duplicates', total - merged FROM totals
UNION ALL SELECT 'geocoded', geocoded FROM totals"""

MERGED_FILE_ORDER_SQL = f"""WITH {KEYED_CTE},
e AS (SELECT key, min(id) AS id, {_ci_max('name')} AS name, {_ci_max('cp')} AS cp FROM keyed GROUP BY key)
SELECT key, id, row_number() OVER (ORDER BY substr(cp, 1, 2), {_fold('name')}, id) AS rank FROM e"""

ALL = {
    "discover_sources": DISCOVER_SOURCES_SQL,
    "load_keyed_listings": LOAD_KEYED_LISTINGS_SQL,
    "merge_entities": MERGE_ENTITIES_SQL,
    "dedupe_per_source": DEDUPE_PER_SOURCE_SQL,
    "keyed_attributes": KEYED_ATTRIBUTES_SQL,
    "phone_rollup": PHONE_ROLLUP_SQL,
    "website_rollup": WEBSITE_ROLLUP_SQL,
    "repair_postcodes": REPAIR_POSTCODES_SQL,
    "harvest_counts": HARVEST_COUNTS_SQL,
    "attribute_type_mix": ATTRIBUTE_TYPE_MIX_SQL,
    "top_merge_keys": TOP_MERGE_KEYS_SQL,
    "duplicate_listing_groups": DUPLICATE_LISTING_GROUPS_SQL,
    "geocode_outcomes": GEOCODE_OUTCOMES_SQL,
    "geo_slugs": GEO_SLUGS_SQL,
    "category_rollup": CATEGORY_ROLLUP_SQL,
    "social_links": SOCIAL_LINKS_SQL,
    "unmapped_categories": UNMAPPED_CATEGORIES_SQL,
    "refresh_category_map": REFRESH_CATEGORY_MAP_SQL,
    "field_fill_rates": FIELD_FILL_RATES_SQL,
    "orphan_attributes": ORPHAN_ATTRIBUTES_SQL,
    "postcode_repair_summary": POSTCODE_REPAIR_SUMMARY_SQL,
    "source_exclusive_entities": SOURCE_EXCLUSIVE_ENTITIES_SQL,
    "source_overlap_pairs": SOURCE_OVERLAP_PAIRS_SQL,
    "name_keyed_namesakes": NAME_KEYED_NAMESAKES_SQL,
    "shared_phone_names": SHARED_PHONE_NAMES_SQL,
    "field_conflicts": FIELD_CONFLICTS_SQL,
    "exact_duplicate_lines": EXACT_DUPLICATE_LINES_SQL,
    "email_domain_counts": EMAIL_DOMAIN_COUNTS_SQL,
    "website_host_counts": WEBSITE_HOST_COUNTS_SQL,
    "opening_hours_by_day": OPENING_HOURS_BY_DAY_SQL,
    "late_pages": LATE_PAGES_SQL,
    "geo_ancestor_paths": GEO_ANCESTOR_PATHS_SQL,
    "item_coordinates": ITEM_COORDINATES_SQL,
    "attach_item_locations": ATTACH_ITEM_LOCATIONS_SQL,
    "item_export_order": ITEM_EXPORT_ORDER_SQL,
    "export_locations": EXPORT_LOCATIONS_SQL,
    "assign_item_slugs": ASSIGN_ITEM_SLUGS_SQL,
    "item_text_fields": ITEM_TEXT_FIELDS_SQL,
    "category_counts_by_department": CATEGORY_COUNTS_BY_DEPARTMENT_SQL,
    "city_postcode_mismatch": CITY_POSTCODE_MISMATCH_SQL,
    "sorted_extract_order": SORTED_EXTRACT_ORDER_SQL,
    "entity_sources": ENTITY_SOURCES_SQL,
    "repair_ocr_emails": REPAIR_OCR_EMAILS_SQL,
    "category_map_closure": CATEGORY_MAP_CLOSURE_SQL,
    "quarantine_extract_lines": QUARANTINE_EXTRACT_LINES_SQL,
    "merge_recap": MERGE_RECAP_SQL,
    "merged_file_order": MERGED_FILE_ORDER_SQL,
}
