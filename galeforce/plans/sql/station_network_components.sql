WITH RECURSIVE parts AS (
    SELECT regexp_extract(section_code, '^([0-9]{5})(:([0-9]{5}))?$', 1) AS a,
           nullif(regexp_extract(section_code, '^([0-9]{5})(:([0-9]{5}))?$', 3), '') AS b
    FROM (SELECT DISTINCT section_code FROM delay_records WHERE regexp_full_match(section_code, '[0-9]{5}(:[0-9]{5})?'))
), nodes AS (
    SELECT a AS node FROM parts UNION SELECT b FROM parts WHERE b IS NOT NULL
), links AS (
    SELECT a AS src, b AS dst FROM parts WHERE b IS NOT NULL AND a <> b
    UNION SELECT b, a FROM parts WHERE b IS NOT NULL AND a <> b
), reach(origin, node) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.origin, l.dst FROM reach r JOIN links l ON l.src = r.node
), comp AS (
    SELECT node, min(origin) AS component FROM reach GROUP BY node
)
SELECT node AS stanox, component, count(*) OVER (PARTITION BY component) AS size FROM comp
