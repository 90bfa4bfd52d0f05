"""Fixtures for the corpus operator tests. All text in these tests is synthetic."""

import pytest

from hazeline.sources.tables import create_local_dataframe
from tests.support import get_env_folder_or_skip


@pytest.fixture(scope="session")
def tokenizer_dir():
    return get_env_folder_or_skip("TOKENIZER_DIR")


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from tuples. Schema fields must be separated by a comma and a space."""

    def create_df(rows, schema):
        col_names = [field.split()[0] for field in schema.split(", ")]
        return create_local_dataframe(
            spark, (dict(zip(col_names, row)) for row in rows), schema
        )

    return create_df


@pytest.fixture(scope="session")
def documents(frame):
    """Build a documents DataFrame with extra columns that collide with operator-generated names."""
    colliding_names = (
        "row_id content set score label spans term words count first keys verdict own"
    )

    def create_documents(rows):
        extra_cols = (f"'extra' AS {name}" for name in colliding_names.split())
        return frame(rows, "doc_id long, text string").selectExpr("*", *extra_cols)

    return create_documents
