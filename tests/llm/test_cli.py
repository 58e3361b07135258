"""Every CLI command writes one output row per document."""

from __future__ import annotations

import pytest

from sensorloom.llm.cli import main
from sensorloom.llm.queries import (
    BYTE_RANKS_FILE,
    WORD_VOCABULARY_FILE,
    vocabulary_path,
)
from sensorloom.llm.token_store import read_tokens
from tests.llm.support import random_text
from tests.support.concurrent import started_cases

# Maps each command to an output column. Placeholders: @ = input table, % = vocabulary directory.
COMMANDS = {
    f"encode --ranks %{BYTE_RANKS_FILE}": "ids",
    "near-duplicates": "component_id",
    "toxicity --labels @": "toxicity",
    f"token-store --vocabulary %{WORD_VOCABULARY_FILE} --end-id 2": "ids",
    "fingerprints": "fingerprint",
    "language-model --train-on @": "score",
    "boilerplate --min-sites 2": "n_removed",
    "language-id": "lang_pred",
    "personal-data": "personal_data",
    "benchmark-overlap --benchmark @ --slop 1": "matches",
}


@pytest.fixture(scope="class")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("commands")
    rows = [(n, n, random_text(n, 20), "en", f"site{n}", n % 2) for n in range(4)]
    docs = spark.createDataFrame(
        rows, ["doc_id", "item_id", "text", "lang", "source", "toxic"]
    )
    docs.coalesce(1).write.parquet(f"{base_dir}/docs")

    def run_command(command):
        target = f"{base_dir}/{command.split()[0]}"
        args = f"{command} --documents @".replace("%", vocabulary_path("")).split()
        main(
            [
                *(arg.replace("@", f"{base_dir}/docs") for arg in args),
                "--target",
                target,
            ],
            spark,
        )
        return (
            read_tokens(docs, target)
            if "token-store" in command
            else spark.read.parquet(target)
        )

    with started_cases(request, "command", run_command) as futures:
        yield futures


class TestCommands:
    @pytest.mark.parametrize(
        "command", COMMANDS, ids=lambda command: command.split()[0]
    )
    def test_writes_expected_column(self, results, command):
        assert results[command].result().dropna(subset=COMMANDS[command]).count() == 4
