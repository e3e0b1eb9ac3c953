WITH members AS (
    SELECT file_id, member.key AS outward, member.id AS place, member.value AS inwards,
           member.type = 'ARRAY'
               AND len(list_filter(json_type(member.value, '$[*]'), lambda kind: kind <> 'VARCHAR')) = 0 AS sound
    FROM (SELECT file_id, try_cast(body AS JSON) AS doc FROM postcode_files), json_each(doc) AS member
    WHERE json_type(doc) = 'OBJECT'
), kept AS (
    SELECT file_id, outward, json_extract_string(inwards, '$[*]') AS inwards
    FROM members
    QUALIFY bool_and(sound) OVER (PARTITION BY file_id)
        AND place = max(place) OVER (PARTITION BY file_id, outward)
), entries AS (
    SELECT file_id, outward, generate_subscripts(inwards, 1)::INTEGER AS pos, unnest(inwards) AS inward FROM kept
)
SELECT *, outward || '-' || inward AS code,
       lower('https://directory.example/explorer/postcode/' || outward || '-' || inward) AS url
FROM entries
