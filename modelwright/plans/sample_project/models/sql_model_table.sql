SELECT id, name, value + 30 AS value FROM {source}
