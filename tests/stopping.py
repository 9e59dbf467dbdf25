"""Fault injection for simulating a job failure during a table write."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stop_while_writing(table_path: str, finished: bool = False) -> Iterator[None]:
    """Inject a failure into the block's first load of the table, after the data files are written.

    If ``finished`` is set, the ``_SUCCESS`` marker is also written, but the job fails before recording the load.
    """
    original_write = DataFrameWriter.parquet

    def write_and_fail(writer: DataFrameWriter, path: str) -> None:
        if not path.startswith(f"{table_path}/") or Path(path).name.endswith("-empty"):
            return original_write(writer, path)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", finished),
            path,
        )
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        yield
