"""Column names that don't clash with those of a caller's table."""


def free_name(columns, wanted: str) -> str:
    """``wanted``, with underscores put before it until no given column has that name."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
