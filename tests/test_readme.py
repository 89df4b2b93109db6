import re
from pathlib import Path


def test_first_python_example_runs(spark, awkward_folder, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    exec(example.replace('"data"', repr(awkward_folder)), {})
    assert "Random Forest" in capsys.readouterr().out
