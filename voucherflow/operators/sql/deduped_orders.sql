SELECT * FROM deduped
