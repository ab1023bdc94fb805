-- Every element of every distinct record whose payload is a JSON array.
SELECT shard, log_offset, received_at, payload, CAST(place - 1 AS INTEGER) AS item, element,
       coalesce(json_type(element) = 'OBJECT', false) AS is_object
FROM (
    SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM (
        SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$[*]') AS elements
        FROM (SELECT DISTINCT * FROM upload_batches)
    )
)
