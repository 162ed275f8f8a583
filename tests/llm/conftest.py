import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_table(sample_dir):
    """Return a function that reads selected columns of a sample table as row tuples."""

    def read_rows(table_name, *columns):
        return list(
            zip(
                *pq.read_table(
                    f"{sample_dir}/{table_name}.parquet", columns=list(columns)
                )
                .to_pydict()
                .values()
            )
        )

    return read_rows
