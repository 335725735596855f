"""Expected results as SQL (DuckDB dialect): what each query returns.

Each constant is one self-contained query over views named after the tables
(``wet_records``, ``gazetteer_lines``, ...). The tests run them in DuckDB on
the same Parquet files and compare with the Spark jobs. They are written for
clarity, not speed: the file text of a segment is built whole here, which the
Spark jobs never do.
"""

from __future__ import annotations

_CRLF2 = "chr(13) || chr(10) || chr(13) || chr(10)"

# Pieces of every crawl file: the segment's rows joined in record order and
# cut at every literal 'WARC/1.0'.
_PIECES = """
files AS (
  SELECT segment, string_agg(content, '' ORDER BY record_no) AS txt
  FROM wet_records GROUP BY segment
),
parts AS (SELECT segment, string_split(txt, 'WARC/1.0') AS p FROM files),
pieces AS (
  SELECT segment, CAST(generate_subscripts(p, 1) - 1 AS BIGINT) AS piece_no, unnest(p) AS text
  FROM parts
),
hosted AS (
  SELECT segment, piece_no, text,
         nullif(regexp_extract(text, 'WARC-Target-URI: https?://([a-z0-9.]*)/', 1), '') AS host
  FROM pieces
)"""

_DICTIONARY = """
dict_fields AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM gazetteer_lines
),
dictionary AS (
  SELECT DISTINCT lower(regexp_replace(f[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS entity
  FROM dict_fields WHERE len(f) >= 2
)"""

_TOKENS = "list_transform(list_filter(string_split_regex({src}, '[^A-Za-z0-9_]+'), lambda x: x <> ''), lambda x: lower(x))"


def _header(name: str, text: str = "text") -> str:
    block = f"split_part({text}, {_CRLF2}, 1)"
    pattern = f"'(?m)^{name}: ([^\\r\\n]*)'"
    return f"CASE WHEN regexp_matches({block}, '(?m)^{name}: ') THEN regexp_extract({block}, {pattern}, 1) END"


def _day(text: str = "text") -> str:
    v = _header("WARC-Date", text)
    return (
        f"CASE WHEN regexp_full_match(coalesce({v}, ''), '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
        f"THEN TRY_CAST(substr({v}, 1, 10) AS DATE) END"
    )


def _mentions(scope: str = "text") -> str:
    return f"""
docs AS (
  SELECT sha256(text) AS doc_key, host, {_day()} AS day, {scope} AS scope
  FROM hosted WHERE contains(host, '.au')
),
mentions AS (
  SELECT DISTINCT doc_key, host, day, entity
  FROM (SELECT doc_key, host, day, unnest({_TOKENS.format(src='scope')}) AS entity FROM docs) t
  JOIN dictionary USING (entity)
),
sets AS (
  SELECT doc_key, list_sort(list(DISTINCT entity)) AS entities, count(DISTINCT entity) AS n FROM mentions GROUP BY doc_key
),
doc_pairs AS (
  SELECT DISTINCT a.doc_key, a.entity AS src, b.entity AS dst
  FROM mentions a JOIN mentions b ON a.doc_key = b.doc_key AND a.entity < b.entity
),
edges AS (
  SELECT src, dst, count(*) AS doc_count, 2 * count(*) AS weight FROM doc_pairs GROUP BY src, dst
)"""


SCAN_WET_RECORDS = f"WITH {_PIECES} SELECT segment, piece_no, text FROM pieces"

CORPUS_COUNTS = f"""WITH {_PIECES}
SELECT count(*) AS records, count(*) FILTER (WHERE contains(host, '.au')) AS passing FROM hosted"""

CORPUS_COUNTS_BY_SEGMENT = f"""WITH {_PIECES}
SELECT segment, count(*) AS records, count(*) FILTER (WHERE contains(host, '.au')) AS passing
FROM hosted GROUP BY segment"""

EXTRACT_DOMAIN = f"WITH {_PIECES} SELECT segment, piece_no, host FROM hosted"

FILTER_DOMAIN = f"WITH {_PIECES} SELECT segment, piece_no, host FROM hosted WHERE contains(host, '.au')"

UNPARSED_HOST_RECORDS = f"""WITH {_PIECES},
pages AS (
  SELECT segment, piece_no, host, {_header('WARC-Target-URI')} AS uri
  FROM hosted WHERE regexp_matches(text, '(?m)^WARC-Type: conversion\\r?$')
)
SELECT segment, piece_no, uri, CASE WHEN uri IS NULL THEN 'no_uri' ELSE 'unparsed' END AS reason
FROM pages WHERE host IS NULL"""

EXACT_DUPLICATE_RECORDS = f"""WITH {_PIECES}
SELECT min({{'s': segment, 'p': piece_no}}).s AS segment, min({{'s': segment, 'p': piece_no}}).p AS piece_no,
       count(*) AS copies, count(DISTINCT segment) AS segments
FROM pieces WHERE text <> '' GROUP BY text HAVING count(*) >= 2"""

MIRRORED_BODIES = f"""WITH {_PIECES},
pages AS (
  SELECT {_header('WARC-Target-URI')} AS url,
         regexp_replace(substr(text, strpos(text, {_CRLF2}) + 4), '[\\r\\n]+$', '') AS body
  FROM pieces WHERE contains(text, 'WARC-Type: conversion') AND strpos(text, {_CRLF2}) > 0
)
SELECT body, count(DISTINCT url) AS urls, count(*) AS pages
FROM pages WHERE body <> '' GROUP BY body HAVING count(DISTINCT url) >= 2"""

HOST_PAGE_COUNTS = f"""WITH {_PIECES}
SELECT host, count(*) AS pieces, count(DISTINCT text) AS documents, contains(host, '.au') AS passes
FROM hosted WHERE host IS NOT NULL GROUP BY host"""

LOAD_DICTIONARY = f"WITH {_DICTIONARY} SELECT entity FROM dictionary"

TOKENIZE_RECORDS = f"""WITH {_PIECES},
toks AS (SELECT segment, piece_no, {_TOKENS.format(src='text')} AS t FROM pieces)
SELECT segment, piece_no, CAST(generate_subscripts(t, 1) - 1 AS BIGINT) AS position, unnest(t) AS token FROM toks"""

MATCH_DICTIONARY = f"""WITH {_PIECES}, {_DICTIONARY},
toks AS (SELECT segment, piece_no, unnest({_TOKENS.format(src='text')}) AS entity FROM pieces)
SELECT DISTINCT segment, piece_no, entity FROM toks JOIN dictionary USING (entity)"""

MULTIWORD_ENTITY_MENTIONS = f"""WITH {_PIECES}, {_DICTIONARY},
toks AS (SELECT segment, piece_no, {_TOKENS.format(src='text')} AS t FROM pieces),
pos AS (SELECT segment, piece_no, t, generate_subscripts(t, 1) AS i FROM toks),
grams AS (
  SELECT segment, piece_no, t[i] AS entity FROM pos
  UNION ALL SELECT segment, piece_no, t[i] || ' ' || t[i + 1] FROM pos WHERE i + 1 <= len(t)
  UNION ALL SELECT segment, piece_no, t[i] || ' ' || t[i + 1] || ' ' || t[i + 2] FROM pos WHERE i + 2 <= len(t)
)
SELECT DISTINCT segment, piece_no, entity FROM grams JOIN dictionary USING (entity)"""

ENTITIES_PER_DOCUMENT = f"""WITH {_PIECES}, {_DICTIONARY}, {_mentions()}
SELECT doc_key, entities, CAST(n AS INTEGER) AS n_entities FROM sets"""

DOCUMENT_ENTITY_PAIRS = f"""WITH {_PIECES}, {_DICTIONARY}, {_mentions()}
SELECT doc_key, src, dst FROM doc_pairs"""

COOCCURRENCE_EDGES = f"""WITH {_PIECES}, {_DICTIONARY}, {_mentions()}
SELECT src, dst, doc_count, weight FROM edges"""

BODY_ONLY_COOCCURRENCE = f"""WITH {_PIECES}, {_DICTIONARY},
{_mentions(f"CASE WHEN strpos(text, {_CRLF2}) > 0 THEN substr(text, strpos(text, {_CRLF2}) + 4) END")}
SELECT src, dst, doc_count, weight FROM edges"""

ENTITY_DOCUMENT_FREQUENCY = f"""WITH {_PIECES}, {_DICTIONARY}, {_mentions()}
SELECT entity, count(DISTINCT doc_key) AS documents, count(DISTINCT host) AS hosts FROM mentions GROUP BY entity"""

ENTITY_MENTIONS_BY_HOST = f"""WITH {_PIECES}, {_DICTIONARY}, {_mentions()}
SELECT host, entity, count(DISTINCT doc_key) AS documents FROM mentions GROUP BY host, entity"""

ENTITY_DAILY_MENTIONS = f"""WITH {_PIECES}, {_DICTIONARY}, {_mentions()}
SELECT day, entity, count(DISTINCT doc_key) AS documents FROM mentions WHERE day IS NOT NULL GROUP BY day, entity"""

ADJACENCY_LISTS = f"""WITH {_PIECES}, {_DICTIONARY}, {_mentions()}
SELECT src, list_sort(list(DISTINCT dst)) AS neighbors FROM edges GROUP BY src"""

VERTEX_DEGREES = f"""WITH {_PIECES}, {_DICTIONARY}, {_mentions()},
sides AS (
  SELECT src AS vertex, dst AS neighbor, doc_count, true AS as_src FROM edges
  UNION ALL SELECT dst, src, doc_count, false FROM edges
)
SELECT vertex, count(DISTINCT neighbor) AS degree, count(*) FILTER (WHERE as_src) AS out_degree,
       sum(doc_count) AS strength
FROM sides GROUP BY vertex"""

HEAVIEST_EDGES = f"""WITH {_PIECES}, {_DICTIONARY}, {_mentions()},
ranked AS (SELECT *, rank() OVER (ORDER BY doc_count DESC) AS rank FROM edges)
SELECT src, dst, doc_count, weight, CAST(rank AS BIGINT) AS rank FROM ranked WHERE rank <= 100"""

TOP_NEIGHBORS_PER_ENTITY = f"""WITH {_PIECES}, {_DICTIONARY}, {_mentions()},
sides AS (
  SELECT src AS vertex, dst AS neighbor, doc_count FROM edges
  UNION ALL SELECT dst, src, doc_count FROM edges
),
ranked AS (SELECT *, rank() OVER (PARTITION BY vertex ORDER BY doc_count DESC) AS rank FROM sides)
SELECT vertex, neighbor, doc_count, CAST(rank AS BIGINT) AS rank FROM ranked WHERE rank <= 10"""


# Gazetteer rows, the last row per city, and the saved map graph.
_GAZETTEER = """
gaz_raw AS (
  SELECT line_no, string_split(line, ',') AS f FROM gazetteer_lines WHERE NOT regexp_matches(line, '^\\s*$')
),
gazetteer AS (
  SELECT line_no, lower(nullif(f[1], '')) AS city,
         TRY_CAST(nullif(f[2], '') AS DOUBLE) AS lat, TRY_CAST(nullif(f[3], '') AS DOUBLE) AS lng,
         nullif(f[4], '') AS country, nullif(f[5], '') AS iso2, nullif(f[6], '') AS admin,
         nullif(f[7], '') AS capital,
         TRY_CAST(nullif(f[8], '') AS BIGINT) AS population, TRY_CAST(nullif(f[9], '') AS BIGINT) AS population_proper
  FROM gaz_raw
),
attrs AS (
  SELECT city, lat, lng, population, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY line_no DESC) AS rn FROM gazetteer WHERE city IS NOT NULL
  ) WHERE rn = 1
)"""

_GRAPH = """
graph AS (
  SELECT src, dst, weight, line_id FROM (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, weight, line_id,
           row_number() OVER (PARTITION BY least(src, dst), greatest(src, dst) ORDER BY line_id DESC) AS rn
    FROM saved_edges WHERE weight IS NOT NULL
  ) WHERE rn = 1
),
verts AS (SELECT src AS vertex FROM graph UNION SELECT dst FROM graph),
enriched AS (
  SELECT v.vertex, a.lat, a.lng, a.population FROM verts v LEFT JOIN attrs a ON a.city = v.vertex
),
scaled AS (
  SELECT src, dst, weight,
         CASE WHEN max(weight) OVER () = min(weight) OVER () THEN NULL
              ELSE (weight - min(weight) OVER ()) / CAST(max(weight) OVER () - min(weight) OVER () AS DOUBLE) END AS scaled
  FROM graph
),
rect AS (
  SELECT src, dst, weight, sqrt(CASE WHEN scaled > 0.25 THEN scaled ELSE 0.001 END) AS transformed FROM scaled
)"""

SCAN_GAZETTEER = f"WITH {_GAZETTEER} SELECT * FROM gazetteer"

ATTRIBUTE_LOOKUP = f"WITH {_GAZETTEER} SELECT * FROM attrs"

GAZETTEER_DUPLICATE_NAMES = f"""WITH {_GAZETTEER}
SELECT city, count(*) AS lines, list_sort(list(line_no)) AS line_nos, max(line_no) AS winning_line_no
FROM gazetteer WHERE city IS NOT NULL GROUP BY city HAVING count(*) >= 2"""

UNDIRECTED_GRAPH = f"WITH {_GAZETTEER}, {_GRAPH} SELECT * FROM graph"

ENRICH_VERTICES = f"WITH {_GAZETTEER}, {_GRAPH} SELECT * FROM enriched"

VERTICES_MISSING_ATTRIBUTES = f"""WITH {_GAZETTEER}, {_GRAPH},
ends AS (SELECT src AS vertex, line_id FROM graph UNION SELECT dst, line_id FROM graph)
SELECT vertex, count(*) AS edges FROM ends WHERE vertex NOT IN (SELECT city FROM attrs) GROUP BY vertex"""

INDUCED_SUBGRAPH = f"""WITH {_GAZETTEER}, {_GRAPH},
kept AS (SELECT vertex, population FROM enriched WHERE population IS NULL OR population >= 500000),
inner_edges AS (
  SELECT src, dst FROM graph
  WHERE src <> dst AND src IN (SELECT vertex FROM kept) AND dst IN (SELECT vertex FROM kept)
),
ends AS (SELECT src AS vertex FROM inner_edges UNION ALL SELECT dst FROM inner_edges)
SELECT k.vertex, k.population, (SELECT count(*) FROM ends e WHERE e.vertex = k.vertex) AS degree FROM kept k"""

MINMAX_WEIGHTS = f"WITH {_GAZETTEER}, {_GRAPH} SELECT src, dst, weight, scaled FROM scaled"

RECTIFY_WEIGHTS = f"WITH {_GAZETTEER}, {_GRAPH} SELECT src, dst, weight, transformed FROM rect"

WEIGHT_BOX_STATS = f"""WITH {_GAZETTEER}, {_GRAPH},
q AS (
  SELECT count(*) AS n, quantile_cont(transformed, 0.25) AS q1, quantile_cont(transformed, 0.5) AS median,
         quantile_cont(transformed, 0.75) AS q3 FROM rect
),
w AS (
  SELECT q.*, (SELECT min(transformed) FROM rect WHERE transformed >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         (SELECT max(transformed) FROM rect WHERE transformed <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM q
)
SELECT n, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM rect WHERE transformed < whisker_low OR transformed > whisker_high) AS outliers
FROM w"""

WEIGHT_HISTOGRAM = f"""WITH {_GAZETTEER}, {_GRAPH},
st AS (
  SELECT count(*) AS n, min(transformed) AS mn, max(transformed) AS mx,
         2 * (quantile_cont(transformed, 0.75) - quantile_cont(transformed, 0.25)) / pow(count(*), 1.0 / 3.0) AS h
  FROM rect
),
nb AS (
  SELECT *, CAST(CASE WHEN n < 2 OR mx = mn THEN 1
                      ELSE least(CASE WHEN h = 0 THEN floor(sqrt(n)) ELSE ceil((mx - mn) / h) END, 50) END AS INTEGER) AS b
  FROM st
),
bins AS (
  SELECT CAST(i AS INTEGER) AS bin, b, mn + (i - 1) * ((mx - mn) / b) AS lo,
         CASE WHEN i = b THEN mx ELSE mn + i * ((mx - mn) / b) END AS hi
  FROM nb, range(1, b + 1) t(i)
)
SELECT bin, lo, hi,
       (SELECT count(*) FROM rect WHERE transformed >= lo AND (transformed < hi OR (bin = b AND transformed <= hi))) AS count
FROM bins"""

VERTEX_LAYER = f"""WITH {_GAZETTEER}, {_GRAPH}
SELECT vertex, lng, lat, population / 1000.0 AS size, (population IS NULL OR population >= 500000) AS labelled
FROM enriched"""

EDGE_LAYER = f"""WITH {_GAZETTEER}, {_GRAPH}
SELECT r.src, r.dst, s.lng AS src_lng, s.lat AS src_lat, d.lng AS dst_lng, d.lat AS dst_lat,
       r.weight AS color_value, 4 * r.transformed AS width
FROM rect r LEFT JOIN enriched s ON s.vertex = r.src LEFT JOIN enriched d ON d.vertex = r.dst"""

EDGES_TO_MAP_TABLES = EDGE_LAYER

# Saved adjacency lines and searches on them. The registered searches start
# from the earliest request whose lower-cased names are both vertices.
_ADJACENCY = """
adj_fields AS (
  SELECT line_id, regexp_split_to_array(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '[ \\t\\r\\n]+') AS f
  FROM adjacency_lines WHERE regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') <> ''
),
adj_edges AS (SELECT DISTINCT f[1] AS src, unnest(f[2:]) AS dst FROM adj_fields),
adj_verts AS (SELECT f[1] AS vertex FROM adj_fields UNION SELECT dst FROM adj_edges)"""

SCAN_ADJACENCY = f"""WITH {_ADJACENCY}
SELECT f[1] AS src, list_sort(list_distinct(flatten(list(f[2:])))) AS neighbors FROM adj_fields GROUP BY f[1]"""

BFS_DISTANCES = f"""WITH RECURSIVE {_ADJACENCY[1:]},
walk(vertex, hops) AS (
  SELECT * FROM (SELECT src, 0 FROM adj_edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 1)
  UNION SELECT e.dst, w.hops + 1 FROM walk w JOIN adj_edges e ON e.src = w.vertex WHERE w.hops < 21
)
SELECT vertex, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY vertex"""

ALL_PAIRS_SEPARATION = f"""WITH RECURSIVE {_ADJACENCY[1:]},
walk(source, vertex, hops) AS (
  SELECT vertex, vertex, 0 FROM adj_verts
  UNION SELECT w.source, e.dst, w.hops + 1 FROM walk w JOIN adj_edges e ON e.src = w.vertex WHERE w.hops < 21
),
best AS (SELECT source, vertex AS target, min(hops) AS hops FROM walk GROUP BY source, vertex)
SELECT source, target, CAST(hops AS INTEGER) AS hops, CAST(hops - 1 AS INTEGER) AS separation
FROM best WHERE source <> target"""

SEPARATION_HISTOGRAM = f"""WITH RECURSIVE {_ADJACENCY[1:]},
walk(source, vertex, hops) AS (
  SELECT vertex, vertex, 0 FROM adj_verts
  UNION SELECT w.source, e.dst, w.hops + 1 FROM walk w JOIN adj_edges e ON e.src = w.vertex WHERE w.hops < 21
),
best AS (SELECT source, vertex AS target, min(hops) AS hops FROM walk GROUP BY source, vertex),
per AS (SELECT CAST(hops AS INTEGER) AS hops, count(*) AS pairs FROM best WHERE source <> target GROUP BY hops),
n AS (SELECT count(*) AS n FROM adj_verts)
SELECT hops, pairs FROM per
UNION ALL
SELECT NULL, n * (n - 1) - (SELECT coalesce(sum(pairs), 0) FROM per) FROM n
WHERE n * (n - 1) - (SELECT coalesce(sum(pairs), 0) FROM per) > 0"""


# Line checks; codes are listed in sorted order.
VALIDATE_GAZETTEER_LINES = """WITH f AS (
  SELECT line_no, regexp_matches(line, '^\\s*$') AS blank, string_split(line, ',') AS f FROM gazetteer_lines
),
k AS (SELECT *, lower(regexp_replace(f[1], '^\\s+|\\s+$', '', 'g')) AS key FROM f),
uses AS (SELECT key, count(*) AS uses FROM k WHERE NOT blank GROUP BY key),
c AS (
  SELECT line_no, list_filter([
    CASE WHEN (coalesce(f[2], '') <> '' AND TRY_CAST(f[2] AS DOUBLE) IS NULL)
           OR (coalesce(f[3], '') <> '' AND TRY_CAST(f[3] AS DOUBLE) IS NULL)
           OR (coalesce(f[8], '') <> '' AND TRY_CAST(f[8] AS DOUBLE) IS NULL)
           OR (coalesce(f[9], '') <> '' AND TRY_CAST(f[9] AS DOUBLE) IS NULL) THEN 'bad_number' END,
    CASE WHEN blank THEN 'blank' END,
    CASE WHEN regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') = '' THEN 'empty_name' END,
    CASE WHEN len(f) <> 9 THEN 'field_count' END,
    CASE WHEN coalesce(f[2], '') = '' OR coalesce(f[3], '') = '' THEN 'no_coordinates' END,
    CASE WHEN coalesce(f[8], '') = '' THEN 'no_population' END,
    CASE WHEN f[1] <> regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') THEN 'padded_name' END,
    CASE WHEN NOT blank AND u.uses > 1 THEN 'repeated_name' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM k LEFT JOIN uses u USING (key)
)
SELECT line_no, problems FROM c WHERE len(problems) > 0"""

VALIDATE_SAVED_EDGES = f"""WITH {_GAZETTEER},
p AS (
  SELECT *, count(*) OVER (PARTITION BY least(src, dst), greatest(src, dst)) AS uses FROM saved_edges
),
c AS (
  SELECT line_id, list_filter([
    CASE WHEN weight IS NULL THEN 'null_weight' END,
    CASE WHEN weight <= 0 THEN 'non_positive_weight' END,
    CASE WHEN src <> lower(src) OR dst <> lower(dst) THEN 'not_lower_case' END,
    CASE WHEN weight % 2 <> 0 THEN 'odd_weight' END,
    CASE WHEN uses > 1 THEN 'repeated_pair' END,
    CASE WHEN src > dst THEN 'reversed' END,
    CASE WHEN src = dst THEN 'self_loop' END,
    CASE WHEN src NOT IN (SELECT city FROM attrs) OR dst NOT IN (SELECT city FROM attrs) THEN 'unknown_vertex' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM p
)
SELECT line_id, problems FROM c WHERE len(problems) > 0"""

VALIDATE_ADJACENCY_LINES = """WITH t AS (
  SELECT line_id, line, regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS core,
         min(line_id) OVER (PARTITION BY line) AS first_id
  FROM adjacency_lines
),
f AS (
  SELECT *, CASE WHEN core = '' THEN NULL ELSE regexp_split_to_array(core, '[ \\t\\r\\n]+') END AS f FROM t
),
v AS (SELECT *, f[1] AS vertex, coalesce(f[2:], []) AS ns FROM f),
c AS (
  SELECT line_id, vertex, list_filter([
    CASE WHEN len(list_filter(ns, lambda n: n < vertex)) > 0 THEN 'backward' END,
    CASE WHEN vertex IS NULL THEN 'blank' END,
    CASE WHEN line_id > first_id THEN 'duplicate_line' END,
    CASE WHEN vertex IS NOT NULL AND len(ns) = 0 THEN 'no_neighbors' END,
    CASE WHEN regexp_matches(line, '^[ \\t\\r\\n]|[ \\t\\r\\n]$') THEN 'padded' END,
    CASE WHEN len(list_distinct(ns)) < len(ns) THEN 'repeat_neighbor' END,
    CASE WHEN list_contains(ns, vertex) THEN 'self_loop' END,
    CASE WHEN contains(line, chr(9)) THEN 'tab' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM v
)
SELECT line_id, vertex, problems FROM c WHERE len(problems) > 0"""

VALIDATE_WET_RECORDS = f"""WITH r AS (
  SELECT segment, record_no, any_value(content) AS content, count(*) AS copies
  FROM wet_records GROUP BY segment, record_no
),
h AS (
  SELECT *, split_part(content, {_CRLF2}, 1) AS head,
         CASE WHEN strpos(content, {_CRLF2}) > 0 THEN substr(content, strpos(content, {_CRLF2}) + 4) END AS body
  FROM r
),
b AS (
  SELECT *, CASE WHEN ends_with(body, {_CRLF2}) THEN substr(body, 1, length(body) - 4) ELSE body END AS body_trim,
         {_header('WARC-Type', 'content')} AS warc_type,
         {_header('Content-Length', 'content')} AS declared
  FROM h
),
c AS (
  SELECT segment, CAST(record_no AS INTEGER) AS record_no, warc_type, list_filter([
    CASE WHEN NOT regexp_matches(head, '(?m)^WARC-Date: \\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z\\r?$') THEN 'bad_date' END,
    CASE WHEN declared IS NULL OR TRY_CAST(declared AS BIGINT) IS NULL
           OR TRY_CAST(declared AS BIGINT) <> strlen(coalesce(body_trim, '')) THEN 'length_mismatch' END,
    CASE WHEN contains(coalesce(body, ''), 'WARC/1.0') THEN 'marker_in_body' END,
    CASE WHEN body IS NULL THEN 'no_blank_line' END,
    CASE WHEN NOT starts_with(content, 'WARC/1.0' || chr(13) || chr(10)) THEN 'no_marker' END,
    CASE WHEN NOT regexp_matches(head, '(?m)^WARC-Type: ') THEN 'no_type' END,
    CASE WHEN coalesce(warc_type, '') = 'conversion' AND NOT regexp_matches(head, '(?m)^WARC-Target-URI: ') THEN 'no_uri' END,
    CASE WHEN copies > 1 THEN 'repeated' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM b
)
SELECT * FROM c WHERE len(problems) > 0"""


COOCCURRENCE_PMI = f"""WITH {_PIECES}, {_DICTIONARY}, {_mentions()},
freq AS (SELECT entity, count(DISTINCT doc_key) AS documents FROM mentions GROUP BY entity),
n AS (SELECT count(*) AS n FROM sets)
SELECT e.src, e.dst, e.doc_count, a.documents AS src_documents, b.documents AS dst_documents,
       ln(n.n * e.doc_count / (a.documents * b.documents)) AS pmi,
       CASE WHEN e.doc_count / n.n < 1
            THEN ln(n.n * e.doc_count / (a.documents * b.documents)) / (-ln(e.doc_count / n.n)) END AS npmi
FROM edges e JOIN freq a ON a.entity = e.src JOIN freq b ON b.entity = e.dst, n"""


# What the crawl says about places.
EMERGING_LINKS = f"""WITH {_PIECES}, {_DICTIONARY}, {_mentions()},
dated AS (SELECT DISTINCT doc_key, day FROM mentions WHERE day IS NOT NULL),
pairs AS (SELECT day, src, dst, count(*) AS documents FROM doc_pairs JOIN dated USING (doc_key) GROUP BY ALL),
counted AS (
  SELECT p.day, p.src, p.dst, p.documents, CAST(coalesce(sum(e.documents), 0) AS BIGINT) AS earlier
  FROM pairs p LEFT JOIN pairs e ON e.src = p.src AND e.dst = p.dst AND e.day BETWEEN p.day - 7 AND p.day - 1
  GROUP BY ALL
),
totals AS (
  SELECT d.day, (SELECT count(*) FROM dated x WHERE x.day = d.day) AS now,
         (SELECT count(*) FROM dated x WHERE x.day BETWEEN d.day - 7 AND d.day - 1) AS past
  FROM (SELECT DISTINCT day FROM dated) d
)
SELECT day, src, dst, documents, earlier,
       CASE WHEN earlier > 0 THEN (documents / now) / (earlier / past) END AS rise
FROM counted JOIN totals USING (day)"""

_KM = """2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))"""

RESOLVE_REPEATED_NAMES = f"""WITH {_PIECES}, {_DICTIONARY}, {_mentions()}, {_GAZETTEER},
located AS (
  SELECT regexp_replace(city, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS entity, line_no, lat, lng
  FROM gazetteer WHERE lat IS NOT NULL AND lng IS NOT NULL
),
candidates AS (SELECT *, count(*) OVER (PARTITION BY entity) AS n FROM located),
named AS (SELECT DISTINCT doc_key, entity FROM mentions),
meant AS (SELECT doc_key, c.* FROM named JOIN candidates c USING (entity)),
means AS (
  SELECT a.doc_key, a.entity, a.line_no, count(b.entity) AS places, avg({_KM}) AS mean_km
  FROM meant a LEFT JOIN meant b ON a.doc_key = b.doc_key AND b.n = 1
  WHERE a.n > 1 GROUP BY ALL
),
nearest AS (SELECT *, min(mean_km) OVER (PARTITION BY doc_key, entity) AS least FROM means)
SELECT doc_key, entity, places, max(line_no) AS line_no, arg_max(mean_km, line_no) AS mean_km
FROM nearest WHERE places = 0 OR mean_km <= least + 0.001 GROUP BY doc_key, entity, places"""

PLACE_KEYWORDS = f"""WITH {_PIECES}, {_DICTIONARY}, {_mentions()},
bodies AS (
  SELECT DISTINCT sha256(text) AS doc_key, substr(text, strpos(text, {_CRLF2}) + 4) AS body
  FROM hosted WHERE contains(host, '.au') AND strpos(text, {_CRLF2}) > 0
),
words AS (
  SELECT DISTINCT doc_key, word FROM (SELECT doc_key, unnest({_TOKENS.format(src='body')}) AS word FROM bodies)
  WHERE doc_key IN (SELECT doc_key FROM sets) AND word NOT IN (SELECT entity FROM dictionary)
),
named AS (SELECT DISTINCT doc_key, entity FROM mentions),
pages AS (SELECT entity, count(*) AS p FROM named GROUP BY entity),
totals AS (SELECT word, count(*) AS w FROM words GROUP BY word),
shared AS (SELECT entity, word, count(*) AS documents FROM named JOIN words USING (doc_key) GROUP BY ALL),
scored AS (
  SELECT entity, word, documents, documents * ln(documents * (SELECT count(*) FROM sets) / (p * w)) AS score
  FROM shared JOIN pages USING (entity) JOIN totals USING (word)
  WHERE documents * (SELECT count(*) FROM sets) > p * w
)
SELECT entity, word, documents, score FROM scored
QUALIFY row_number() OVER (PARTITION BY entity ORDER BY round(score, 9) DESC, word) <= 10"""
