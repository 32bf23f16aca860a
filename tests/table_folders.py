"""Where the test tables are."""

import os


def data_dir(scale: str) -> str:
    """A folder of source tables: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
