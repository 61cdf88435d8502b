"""Test that the package's README examples and CLI work as documented."""

import re
from pathlib import Path

import pyarrow.parquet as pq

import cupel.llm
from cupel.llm.__main__ import JOBS, main

README = Path(cupel.llm.__file__).with_name("README.md").read_text()


def test_readme_examples_convert_documents_to_input_matrices(
    spark, sample_data, tmp_path
):
    namespace = {}
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        example = example.replace("/data/packed", f"{tmp_path}/packed")
        exec(example.replace("/data/crawl", sample_data), namespace)
    assert namespace["inputs"]["input_ids"].shape == (
        len(namespace["boundaries"]),
        2048,
    )


def test_readme_documents_every_job():
    assert {job.__name__ for job in JOBS} <= set(re.findall(r"`(\w+)`", README))


def test_cli_saves_job_output(spark, sample_data, tmp_path):
    main(["language_labels", sample_data, "--save", f"{tmp_path}/labels"])
    labels = pq.read_table(tmp_path / "labels")
    input_metadata = [
        pq.read_metadata(f"{sample_data}/{name}.parquet")
        for name in ("documents", "pages")
    ]
    assert len(labels) == sum(metadata.num_rows for metadata in input_metadata)
    assert set(labels["language"].to_pylist()) == {"de", "en", "es", "fr"}
