"""DataFrame operators: transforms, running aggregates and stream time, tables, temporal joins, top-k, windows, sketches, folds."""
