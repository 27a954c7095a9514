"""Test that the example in the package's README runs."""

import os
import re
from importlib.resources import files

from rowloom.llm.queries import TOKENIZER_FILE
from rowloom.sources.tables import load_table


def test_readme_example_runs(spark, small_dir, tmp_path):
    namespace = {
        "spark": spark,
        "root": str(tmp_path),
        "documents": load_table(spark, small_dir, "documents"),
        "tokenizer_file": os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    }
    readme = (files("rowloom.llm") / "README.md").read_text("utf-8")
    exec(re.search(r"(?s)```python\n(.*?)```", readme)[1], namespace)
    shards = spark.read.parquet(str(tmp_path / "shards"))
    assert namespace["tokens"].count() > 0
    assert namespace["tokens"].join(shards, "doc_id", "left_anti").isEmpty()
