-- Every top-level key of every uploaded message, with its last value and the ways to read it.
SELECT shard, log_offset, item, name, kind,
       CASE WHEN kind IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN raw END AS text,
       CASE WHEN regexp_full_match(raw, '-?[0-9]+') THEN try_cast(raw AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(raw, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(raw AS DOUBLE) END AS number
FROM (
    SELECT *, coalesce(json_type(content), 'NULL') AS kind, json_extract_string(content, '$') AS raw
    FROM (
        SELECT shard, log_offset, item, unnest(json_keys(element)) AS name,
               unnest(json_extract(element, '$.*')) AS content, generate_subscripts(json_keys(element), 1) AS place
        FROM ${upload_elements}
        WHERE is_object
    )
    QUALIFY row_number() OVER (PARTITION BY shard, log_offset, item, name ORDER BY place DESC) = 1
)
