WITH e AS (SELECT rowid AS r, unnest(string_split(items_in_order, ', ')) AS entry FROM (SELECT row_number() OVER () AS rowid, items_in_order FROM fact)),
     p AS (SELECT r, CAST(regexp_extract(entry, '^([0-9]+) x ', 1) AS HUGEINT) AS q,
                  regexp_replace(regexp_extract(entry, '(?s)^[0-9]+ x (.*)$', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS dish
           FROM e WHERE regexp_matches(entry, '(?s)^[0-9]+ x '))
SELECT dish, CAST(sum(q) AS BIGINT) AS quantity, count(DISTINCT r) AS order_count FROM p GROUP BY dish
