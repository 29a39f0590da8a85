"""Test that the example in the ``tablecraft.llm`` README works as documented."""

import re
from pathlib import Path

import tablecraft.llm
from tests.helpers import collect_sorted


def test_readme_example_keeps_two_documents():
    readme = (
        Path(tablecraft.llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    )
    namespace = {}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert collect_sorted(namespace["clean"], "doc_id") == [(1,), (4,)]
