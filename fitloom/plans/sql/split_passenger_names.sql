WITH cut AS (
    SELECT passenger_id, len(regexp_extract_all(full_name, '[,.]')) AS n_separators,
        list_transform(
            [regexp_extract(full_name, '^([^,.]*)', 1),
             regexp_extract(full_name, '^[^,.]*[,.]([^,.]*)', 1),
             regexp_extract(full_name, '(?s)^[^,.]*[,.][^,.]*[,.](.*)', 1)],
            lambda piece: regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS pieces
    FROM passengers
)
SELECT passenger_id, pieces[1] AS family_name,
    CASE WHEN n_separators >= 1 THEN pieces[2] END AS title,
    CASE WHEN n_separators >= 2 THEN pieces[3] END AS given_name
FROM cut
