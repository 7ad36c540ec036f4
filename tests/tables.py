"""Where the landed test tables are."""

import os


def data_root(sf: str) -> str:
    """Folder of the landed test tables at scale ``sf`` (e.g. ``sf0.01``)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)
