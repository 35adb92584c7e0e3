import re
from importlib import resources

from synthledger.llm.jobs import SECOND_TOKENIZER_FILE, tokenizer_path


def test_readme_python_examples_run(spark, small_dir, tmp_path):
    readme = resources.files("synthledger.llm").joinpath("README.md").read_text("utf-8")
    output_dir = str(tmp_path / "sequences")
    paths = {
        "data_dir": small_dir,
        "output_dir": output_dir,
        "tokenizer_path": tokenizer_path(),
    }
    paths["model_path"] = tokenizer_path(name=SECOND_TOKENIZER_FILE)
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, {"spark": spark, **paths})
    assert (
        spark.read.parquet(output_dir).filter("length(ids) = 4 * length").count() > 100
    )
