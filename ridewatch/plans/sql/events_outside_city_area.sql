-- Events of a registry city positioned outside its service box.
WITH reg AS (SELECT *, lower(regexp_replace(trim(regexp_replace(nfc_normalize(name), '[\s\p{Z}\x1c-\x1f\x85]+', ' ', 'g')), '^ | $', '', 'g')) AS k
             FROM cities),
ev AS (SELECT *, lower(regexp_replace(trim(regexp_replace(nfc_normalize(city), '[\s\p{Z}\x1c-\x1f\x85]+', ' ', 'g')), '^ | $', '', 'g')) AS k
       FROM trip_events WHERE city IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon))
SELECT ev.id, ev.event_type, reg.city_id, ev.lat, ev.lon FROM ev JOIN reg ON ev.k = reg.k
WHERE ev.lat < reg.min_lat OR ev.lat > reg.max_lat OR ev.lon < reg.min_lon OR ev.lon > reg.max_lon
