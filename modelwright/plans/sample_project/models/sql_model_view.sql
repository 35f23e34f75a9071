SELECT id, name, value + 10 AS value FROM {source}
