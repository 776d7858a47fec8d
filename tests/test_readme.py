"""Check that the README examples run as written."""

from __future__ import annotations

import re
from pathlib import Path


def test_quick_start_runs(spark, data_root, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    code = "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    code = code.replace('"/data/', f'"{data_root}/sf0.001/').replace(
        '"/shared/', f'"{tmp_path}/'
    )
    namespace = {"spark": spark}
    exec(code, namespace)
    assert (
        namespace["training"].count()
        == namespace["served"].count()
        == namespace["requests"].count()
    )
    assert (
        namespace["training"].dropna().count() > 0
        and namespace["served"].dropna().count() > 0
    )
