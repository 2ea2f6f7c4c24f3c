"""Comparing query results without regard to row order."""


def normalize_rows(rows, places: int = 9):
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    def norm(v):
        if isinstance(v, float):
            return round(v, places)
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
