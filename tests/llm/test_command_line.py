import pytest

from sealbook.cli import main
from sealbook.llm.queries import JOBS


@pytest.mark.parametrize("name", ["document_fingerprints", "formatted_conversations"])
def test_corpus_job_writes_output(spark, tables_root, tmp_path, name):
    output_path = str(tmp_path / "result")
    main([name, str(tables_root / "sf0.001"), "--output", output_path], JOBS)
    assert not spark.read.parquet(output_path).isEmpty()
