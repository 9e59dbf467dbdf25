from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.sources import folders


@pytest.fixture(params=["local", "mounted"])
def folder(request, spark, tmp_path):
    """Return a local directory path or a ViewFS URI accessible only through Hadoop."""
    if request.param == "local":
        return f"{tmp_path}/with space"
    mount_table = f"table{abs(hash(tmp_path))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def test_write_text_file_does_not_overwrite_existing_file(spark, folder):
    folders.write_text_file(spark, f"{folder}/new/note", "ก first")
    with pytest.raises(FileExistsError):
        folders.write_text_file(spark, f"{folder}/new/note", "second")
    assert folders.read_text_file(spark, f"{folder}/new/note") == "ก first"


def test_exactly_one_concurrent_claim_succeeds(spark, folder):
    path = f"{folder}/claims/next"
    writers = [f"writer-{i}" for i in range(8)]
    assert folders.get_claim_owner(spark, path) is None
    with ThreadPoolExecutor(len(writers)) as pool:
        results = list(
            pool.map(lambda writer: folders.try_claim(spark, path, writer), writers)
        )
    assert [
        writer for writer, acquired in zip(writers, results, strict=True) if acquired
    ] == [folders.get_claim_owner(spark, path)]
