"""DataFrame operators: decoding, flattening, latest-by-key, aggregates and selections."""
