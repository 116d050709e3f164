-- Each stored city spelling with its registry match by normal form.
WITH raw AS (SELECT city AS raw_city, CAST(count(*) AS BIGINT) AS "rows" FROM trip_events WHERE city IS NOT NULL GROUP BY city),
nf AS (SELECT raw_city, "rows",
              lower(regexp_replace(trim(regexp_replace(nfc_normalize(raw_city), '[\s\p{Z}\x1c-\x1f\x85]+', ' ', 'g')), '^ | $', '', 'g')) AS k
       FROM raw),
reg AS (SELECT city_id, name,
               lower(regexp_replace(trim(regexp_replace(nfc_normalize(name), '[\s\p{Z}\x1c-\x1f\x85]+', ' ', 'g')), '^ | $', '', 'g')) AS k
        FROM cities)
SELECT nf.raw_city, nf."rows", reg.city_id, reg.name FROM nf LEFT JOIN reg ON nf.k = reg.k
