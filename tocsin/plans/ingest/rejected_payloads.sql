SELECT * EXCLUDE (payload), CAST(length(payload) AS INTEGER) AS payload_chars FROM ${upload_rejects}
