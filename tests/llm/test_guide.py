"""Smoke test for the README example."""

import re
from pathlib import Path

from shelfscope import llm
from tests.llm.made_up import make_prose, write_corpus


def test_readme_example_deduplicates_and_packs_documents(spark, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    (code,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"spark": spark}
    exec(
        code.replace(
            "tables", write_corpus(tmp_path, [(1, make_prose(1)), (2, make_prose(1))])
        ),
        namespace,
    )
    assert [row.offsets for row in namespace["sequences"].collect()] == [[0]]
