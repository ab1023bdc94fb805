SELECT * FROM ${upload_messages}
