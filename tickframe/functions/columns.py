"""Column-name rules of the raw tick feed."""


def normalize_name(name: str) -> str:
    """Replace every space by an underscore, then lower-case. No trimming or collapsing."""
    return name.replace(" ", "_").lower()
