"""``python -m tillscope.llm``: apply one operator to a Parquet table of documents and write a new table."""

from tillscope.cli import run_command
from tillscope.llm.jobs import COMMANDS

if __name__ == "__main__":
    run_command(
        "tillscope.llm",
        "Prepare a text corpus for training language models, on Spark.",
        COMMANDS,
    )
