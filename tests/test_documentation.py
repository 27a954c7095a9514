"""Check that documentation examples run and reference valid names."""

import json
import re
from pathlib import Path

from rowloom.sources.tables import load_table

ROOT = Path(__file__).parents[1]


def test_readme_python_examples_run(spark, small_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "0.json").write_text(
        json.dumps({"id": "a", "embedding": [0.5] * 768})
    )
    namespace = {
        "spark": spark,
        "root": str(tmp_path),
        "documents": load_table(spark, small_dir, "documents"),
        "searches": load_table(spark, small_dir, "search_queries"),
    }
    for example in re.findall(
        r"(?s)```python\n(.*?)```", (ROOT / "README.md").read_text()
    ):
        exec(example, namespace)
    assert namespace["answers"].count() > 0
    assert (namespace["current"].count(), namespace["quarantined"].count()) == (1, 0)
