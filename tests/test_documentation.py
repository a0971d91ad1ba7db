import re
from pathlib import Path

from rowkeep.plans.config import parse_config
from tests.support.folders import write_files

ROOT = Path(__file__).parents[1]


def test_readme_example_runs(spark, odd_dir, tmp_path):
    write_files(tmp_path, {"landing/fills/a.txt": "fill_id|cost\n1|2\nx|3"})
    namespace = {"spark": spark, "root": str(tmp_path), "tables": odd_dir}
    exec(
        re.search(r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL)[
            1
        ],
        namespace,
    )
    assert namespace["current_claims"].count() == namespace["claims"].count()
    assert namespace["every_fill"].count() == namespace["rejected_fills"].count() == 1
    assert (
        sum(claim_count for _, claim_count in namespace["by_status"].collect())
        == namespace["claims"].count()
    )


def test_example_config_is_valid(spark):
    config = parse_config(spark, (ROOT / "examples" / "nightly.json").read_text())
    assert [feed.process for feed in config.feeds] == [
        "claims",
        "claim_lines",
        "fills",
        "payments",
        "fees",
    ]
    assert config.destination.schema == "stg"
