SELECT * FROM raw_union
