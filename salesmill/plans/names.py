"""Name generation for temporary columns."""

import uuid


def private_name(purpose: str) -> str:
    """Generate a unique column name that won't collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:12]}"
